-- uses: charted_sessions
SELECT view_id, club_id, category, series_label, year_month,
       sum(attended) / count(*) AS avg_attended
FROM charted_sessions
GROUP BY ALL
