-- uses: member_rows session_columns
SELECT sheet_id, row_idx, col_idx, club_id, member_name, session_name, session_date,
       session_day_of_week,
       coalesce(
           CASE WHEN regexp_full_match(cell_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trunc(try_cast(trim(cell_value) AS DOUBLE)) AS BIGINT) END,
           0) AS attended
FROM member_rows
JOIN session_columns USING (sheet_id)
LEFT JOIN sheet_cells USING (sheet_id, row_idx, col_idx)
