SELECT club_id, session_name, session_date, sum(attended)::BIGINT AS head_count,
       count(DISTINCT member_name) AS listed_members,
       list_sort(list_distinct(list(CASE WHEN attended = 1 THEN member_name END))) AS attendees
FROM attendance
WHERE session_name IS NOT NULL
GROUP BY ALL
