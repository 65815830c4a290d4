SELECT a.club_id, a.session_name, count(DISTINCT session_date) AS session_dates,
       sum(attended)::BIGINT AS total_attended,
       min(session_date) AS first_date, max(session_date) AS last_date
FROM attendance a
ANTI JOIN name_mappings m ON m.club_id = a.club_id AND m.raw_session_name = a.session_name
ANTI JOIN session_types t ON t.club_id = a.club_id AND t.session_name = a.session_name
WHERE a.session_name IS NOT NULL
GROUP BY ALL
