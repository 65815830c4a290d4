WITH counts AS (
    SELECT club_id, count(*) AS checked_rows,
           count(*) FILTER (member_name IS NULL) AS null_name,
           count(*) FILTER (starts_with(member_name, '*Attendance')) AS footer_row,
           count(*) FILTER (attended NOT IN (0, 1)) AS bad_mark,
           count(*) FILTER (session_date >= DATE '2025-12-15') AS future_date,
           count(*) FILTER (ends_with(session_name, '*')) AS starred_title,
           count(*) FILTER (coalesce(session_name, '') IN ('', 'nan')) AS blank_title,
           count(*) - count(DISTINCT (member_name, session_name, session_date)) AS repeated_key
    FROM attendance
    GROUP BY club_id
)
SELECT club_id, rule_name, checked_rows, violations, violations = 0 AS passed
FROM counts UNPIVOT (violations FOR rule_name IN (
    null_name, footer_row, bad_mark, future_date, starred_title, blank_title, repeated_key))
