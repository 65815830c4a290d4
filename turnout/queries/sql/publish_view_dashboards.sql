-- uses: sessions_in_views view_trend_series view_yoy_cells
WITH shown AS (
    SELECT view_id, count(*) AS held, sum(attended) AS attended,
           min(session_date) AS first_date, max(session_date) AS last_date,
           count(DISTINCT series_label) AS series,
           sum(attended) FILTER (session_name IS NOT NULL) AS titled
    FROM sessions_in_views GROUP BY ALL
), charted AS (
    SELECT view_id, count(*) AS points, count(DISTINCT year_month[:4]) AS years,
           max(avg_attended) AS peak_avg
    FROM view_trend_series GROUP BY ALL
), cells AS (
    SELECT view_id, count(*) AS cells FROM view_yoy_cells JOIN shown USING (view_id) GROUP BY ALL
)
SELECT view_id, club_id, coalesce(held, 0) AS session_rows,
       coalesce(attended, 0)::BIGINT AS total_attended, first_date, last_date,
       coalesce(points, 0) AS monthly_rows, coalesce(cells, 0) AS cell_rows,
       coalesce(series, 0) AS stats_rows, coalesce(titled, 0)::BIGINT AS stats_attended,
       coalesce(years, 0) AS years_shown, peak_avg
FROM saved_views
LEFT JOIN shown USING (view_id) LEFT JOIN charted USING (view_id) LEFT JOIN cells USING (view_id)
