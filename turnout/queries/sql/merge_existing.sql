-- uses: combine_exports
SELECT *
FROM (SELECT *, 'stored' AS origin FROM attendance
      UNION ALL
      SELECT * EXCLUDE (sheet_id), 'new' FROM combine_exports)
WHERE session_date < DATE '2025-12-15'
QUALIFY row_number() OVER (PARTITION BY club_id, member_name, session_name, session_date
                           ORDER BY origin = 'new', attended DESC) = 1
