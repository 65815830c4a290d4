-- uses: types_in_force
SELECT s.*, if(t.category NOT IN ('', 'NA'), t.category, 'Other') AS category,
       year(session_date)::INT AS session_year, month(session_date)::INT AS session_month,
       strftime(session_date, '%b') AS month_name, strftime(session_date, '%Y-%m') AS year_month
FROM session_counts s LEFT JOIN types_in_force t USING (club_id, session_name)
