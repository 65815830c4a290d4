-- uses: enrich_sessions
SELECT club_id, session_name, session_day_of_week,
       date_trunc('month', session_date)::DATE AS month_start, category, count(*) AS num_sessions,
       sum(attended)::BIGINT AS total_attended, sum(attended) / count(*) AS avg_attended,
       max(session_date) AS last_date
FROM enrich_sessions
WHERE category <> 'Other'
GROUP BY ALL
