-- uses: tidy_export
SELECT sheet_id, club_id, member_name, session_name, session_date,
       count(DISTINCT row_idx) AS namesake_rows, count(DISTINCT col_idx) AS same_day_columns,
       first(attended ORDER BY col_idx, row_idx) AS kept_attended,
       (sum(attended) - first(attended ORDER BY col_idx, row_idx))::BIGINT AS lost_attended
FROM tidy_export
GROUP BY ALL
HAVING count(*) > 1
