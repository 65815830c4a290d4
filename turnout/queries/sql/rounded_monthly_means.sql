-- uses: enrich_sessions
SELECT club_id, category, session_name, session_day_of_week,
       date_trunc('month', session_date)::DATE AS month_start,
       round_even(10 * sum(attended) / count(*), 0) / 10 AS mean
FROM enrich_sessions
WHERE category <> 'Other'
GROUP BY ALL
