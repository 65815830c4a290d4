WITH headings AS (
    SELECT sheet_id, col_idx, regexp_replace(cell_value, '\.[0-9]+$', '') AS stamp,
           try_cast(if(length(stamp) = 16, stamp || ':00', stamp) AS TIMESTAMP) AS starts_at
    FROM sheet_cells
    WHERE row_idx = 0
      AND regexp_full_match(stamp, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
), titles AS (
    SELECT sheet_id, col_idx,
           regexp_replace(
               rtrim(regexp_replace(cell_value, '[\s\v\x85\pZ]+$', ''), '*'),
               '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS title
    FROM sheet_cells
    WHERE row_idx = 1
)
SELECT sheet_id, col_idx, starts_at, starts_at::DATE AS session_date,
       dayname(starts_at) AS session_day_of_week, coalesce(title, 'nan') AS session_name
FROM headings LEFT JOIN titles USING (sheet_id, col_idx)
WHERE year(starts_at) > 0
