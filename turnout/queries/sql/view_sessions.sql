-- uses: sessions_in_views
SELECT view_id, club_id,
       row_number() OVER (PARTITION BY view_id
                          ORDER BY session_date DESC, session_name NULLS FIRST, attended DESC)
           AS row_no,
       session_name, session_date, session_day_of_week, category, attended
FROM sessions_in_views
