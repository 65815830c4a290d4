-- uses: combine_exports
SELECT club_id, member_name, session_name, session_date, c.attended, export_month, c.sheet_id,
       count(DISTINCT t.sheet_id) AS sheet_count
FROM combine_exports c
JOIN sheets USING (sheet_id, club_id)
JOIN tidy_export t USING (club_id, member_name, session_name, session_date)
GROUP BY ALL
