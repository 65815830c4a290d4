WITH name_columns AS (
    SELECT sheet_id, min(col_idx) AS col_idx
    FROM sheet_cells
    WHERE row_idx = 0 AND cell_value = 'Name'
    GROUP BY sheet_id
)
SELECT sheet_id, row_idx, club_id, export_month, cell_value AS member_name
FROM sheet_cells JOIN name_columns USING (sheet_id, col_idx) JOIN sheets USING (sheet_id)
WHERE row_idx >= 2 AND NOT starts_with(cell_value, '*Attendance')
