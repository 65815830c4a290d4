-- uses: member_rows
WITH listed AS (SELECT DISTINCT club_id, export_month, member_name FROM member_rows),
months AS (
    SELECT *, lag(export_month) OVER (PARTITION BY club_id ORDER BY export_month) AS previous_month
    FROM (SELECT DISTINCT club_id, export_month FROM listed)
), people AS (SELECT club_id, member_name, list(export_month) AS seen FROM listed GROUP BY ALL)
SELECT club_id, export_month, member_name, previous_month,
       CASE WHEN list_contains(seen, previous_month) THEN 'left'
            WHEN list_min(seen) < export_month THEN 'returned'
            ELSE 'joined' END AS movement
FROM months JOIN people USING (club_id)
WHERE list_contains(seen, export_month) <> list_contains(seen, previous_month)
