-- uses: enrich_sessions
SELECT club_id, year_month, session_name, session_day_of_week, category,
       session_name || ' (' || session_day_of_week || ')' AS series_label,
       count(*) AS num_sessions, sum(attended) / count(*) AS avg_attended
FROM enrich_sessions
WHERE category <> 'Other'
GROUP BY ALL
