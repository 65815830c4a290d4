-- uses: enrich_sessions
SELECT club_id, category, session_name, session_day_of_week,
       session_name || ' (' || session_day_of_week || ')' AS series_label,
       strftime(session_date, '%Y') AS session_year, session_month,
       monthname(session_date) AS month_name, sum(attended) / count(*) AS avg_attended
FROM enrich_sessions
WHERE category IN ('Swim', 'Bike', 'Run', 'S&C')
GROUP BY ALL
