-- uses: tidy_export
SELECT coalesce(c.cell_type, 'missing') AS cell_type, cell_value, attended, count(*) AS cell_count,
       count(DISTINCT sheet_id) AS sheet_count, count(DISTINCT club_id) AS club_count
FROM tidy_export LEFT JOIN sheet_cells c USING (sheet_id, row_idx, col_idx)
GROUP BY ALL
