-- uses: canonicalise_names
SELECT club_id, session_name, session_date, session_day_of_week, sum(attended)::BIGINT AS attended
FROM canonicalise_names
WHERE session_name <> ''
GROUP BY ALL
