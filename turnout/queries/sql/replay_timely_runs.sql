-- uses: tidy_export
SELECT club_id, member_name, session_name, session_date, attended, sheet_id,
       arrived_at::DATE AS stored_on
FROM tidy_export JOIN sheets USING (sheet_id, club_id)
WHERE session_date < arrived_at::DATE
QUALIFY row_number() OVER (PARTITION BY club_id, member_name, session_name, session_date
                           ORDER BY arrived_at, sheet_id, col_idx, row_idx) = 1
