-- uses: sessions_in_views
WITH picks AS (
    SELECT view_id, pick.category, pick.series_label
    FROM (SELECT view_id, unnest(series_picks) AS pick FROM saved_views)
    WHERE pick.series_label IS NOT NULL
), sports AS (FROM sessions_in_views WHERE category IN ('Swim', 'Bike', 'Run', 'S&C'))
SELECT * FROM sports ANTI JOIN picks USING (view_id, category)
UNION ALL
SELECT * FROM sports SEMI JOIN picks USING (view_id, category, series_label)
