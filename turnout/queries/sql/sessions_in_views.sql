-- uses: enrich_sessions
SELECT view_id, e.*, session_name || ' (' || session_day_of_week || ')' AS series_label
FROM saved_views JOIN enrich_sessions e USING (club_id)
WHERE if(categories IS NULL, category <> 'Other', list_contains(categories, category))
  AND (start_date IS NULL OR end_date IS NULL OR session_date BETWEEN start_date AND end_date)
