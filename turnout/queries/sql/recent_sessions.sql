-- uses: enrich_sessions
SELECT club_id,
       row_number() OVER (PARTITION BY club_id
                          ORDER BY session_date DESC, session_name, attended DESC) AS row_no,
       session_name, session_date, session_day_of_week, category, attended
FROM enrich_sessions
WHERE category <> 'Other'
