SELECT club_id, count(*) AS row_count, count(DISTINCT member_name) AS members,
       count(DISTINCT (session_name, session_date)) FILTER (session_name IS NOT NULL) AS sessions,
       sum(attended)::BIGINT AS total_attended,
       min(session_date) AS first_date, max(session_date) AS last_date,
       sum(attended) / count(*) AS attendance_rate
FROM attendance
GROUP BY club_id
