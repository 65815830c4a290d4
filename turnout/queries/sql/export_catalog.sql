WITH parsed AS (
    SELECT file_id, club_id, file_name,
           row_number() OVER (
               PARTITION BY club_id, file_name ORDER BY arrived_at DESC, file_id DESC) AS recency,
           regexp_extract(
               translate(file_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               'club_attendance_([a-z]+)_([0-9]{2})\.xlsx$', ['letters', 'digits']) AS part,
           list_position(
               ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
               if(part['letters'] = 'sept', 'sep', part['letters'])) AS month_no
    FROM export_files
), classified AS (
    SELECT *,
           CASE WHEN contains(file_name, '/') OR starts_with(file_name, '~$')
                     OR NOT ends_with(file_name, '.xlsx') THEN 'ignored'
                WHEN recency > 1 THEN 'replaced'
                WHEN part['letters'] = '' THEN 'bad_pattern'
                WHEN month_no IS NULL THEN 'bad_month'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok'
                THEN make_date(2000 + try_cast(part['digits'] AS INT), month_no, 1) END AS export_month
    FROM parsed
)
SELECT file_id, club_id, file_name, status, export_month,
       CASE WHEN status = 'ok' THEN row_number() OVER (
           PARTITION BY club_id, status ORDER BY export_month, file_name) - 1
       END::INT AS source_rank
FROM classified
