-- uses: tidy_export combine_exports
SELECT club_id, sheet_count,
       (SELECT count(*) FROM tidy_export t WHERE t.club_id = c.club_id) AS tidy_rows,
       (SELECT count(*) FROM tidy_export t
        WHERE t.club_id = c.club_id AND session_date >= DATE '2025-12-15') AS future_rows,
       (SELECT count(*) FROM combine_exports k WHERE k.club_id = c.club_id) AS kept_rows,
       (SELECT count(*) - count(DISTINCT (member_name, session_name, session_date))
        FROM tidy_export t
        WHERE t.club_id = c.club_id AND session_date < DATE '2025-12-15') AS duplicate_rows
FROM (SELECT club_id, count(*) AS sheet_count FROM sheets GROUP BY club_id) c
