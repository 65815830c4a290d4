-- uses: charted_sessions
SELECT view_id, club_id, category, session_name, session_day_of_week, series_label,
       strftime(session_date, '%Y') AS session_year, session_month,
       monthname(session_date) AS month_name, sum(attended) / count(*) AS avg_attended
FROM charted_sessions
GROUP BY ALL
