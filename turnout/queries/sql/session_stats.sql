-- uses: enrich_sessions
SELECT club_id, session_name, session_day_of_week, category,
       round_even(10 * sum(attended) / count(*), 0) / 10 AS avg_attended,
       sum(attended)::BIGINT AS total_attended, count(*) AS num_sessions,
       max(attended) AS max_attended, min(attended) AS min_attended,
       rank() OVER (PARTITION BY club_id ORDER BY sum(attended) DESC)::INT AS total_rank
FROM enrich_sessions
WHERE category <> 'Other'
GROUP BY club_id, session_name, session_day_of_week, category
