-- uses: active_mappings
SELECT a.club_id, member_name, a.session_name AS raw_session_name,
       coalesce(m.parsed_session_name, a.session_name) AS session_name,
       session_date, session_day_of_week, attended
FROM attendance a
LEFT JOIN active_mappings m ON m.club_id = a.club_id AND m.raw_session_name = a.session_name
