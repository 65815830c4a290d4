-- uses: canonicalise_names types_in_force
WITH mix AS (
    SELECT club_id, member_name,
           if(t.category NOT IN ('', 'NA'), t.category, 'Other') AS category,
           count(DISTINCT (session_name, session_date)) AS sessions_listed,
           count(DISTINCT (session_name, session_date)) FILTER (attended > 0) AS sessions_attended
    FROM canonicalise_names LEFT JOIN types_in_force t USING (club_id, session_name)
    WHERE member_name IS NOT NULL AND session_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, sessions_attended / sessions_listed AS attendance_rate,
       sessions_attended
           / nullif(sum(sessions_attended) OVER (PARTITION BY club_id, member_name), 0)
           AS category_share
FROM mix
