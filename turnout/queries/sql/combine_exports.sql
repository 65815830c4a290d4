-- uses: tidy_export
SELECT club_id, member_name, session_name, session_date, session_day_of_week, attended, sheet_id
FROM tidy_export JOIN sheets USING (sheet_id, club_id)
WHERE session_date < DATE '2025-12-15'
QUALIFY row_number() OVER (PARTITION BY club_id, member_name, session_name, session_date
                           ORDER BY export_month, sheet_id, col_idx, row_idx) = 1
