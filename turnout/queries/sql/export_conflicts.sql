-- uses: tidy_export
WITH per_sheet AS (
    SELECT club_id, member_name, session_name, session_date, export_month, sheet_id,
           first(attended ORDER BY col_idx, row_idx) AS mark
    FROM tidy_export JOIN sheets USING (sheet_id, club_id)
    WHERE session_date < DATE '2025-12-15'
    GROUP BY ALL
), per_key AS (
    SELECT club_id, member_name, session_name, session_date,
           list(sheet_id ORDER BY export_month, sheet_id) AS ids,
           list(mark ORDER BY export_month, sheet_id) AS marks
    FROM per_sheet
    GROUP BY ALL
)
SELECT club_id, member_name, session_name, session_date,
       ids[1] AS kept_sheet_id, marks[1] AS kept_attended,
       ids[-1] AS latest_sheet_id, marks[-1] AS latest_attended, len(ids) AS sheet_count,
       len([mark FOR mark IN marks IF mark <> marks[1]]) AS dissenting_sheets
FROM per_key
WHERE list_min(marks) <> list_max(marks)
