-- uses: canonicalise_names types_in_force
SELECT club_id, session_name, session_date,
       if(t.category NOT IN ('', 'NA'), t.category, 'Other') AS category,
       count(*) AS row_count, sum(attended)::BIGINT AS attended
FROM canonicalise_names LEFT JOIN types_in_force t USING (club_id, session_name)
WHERE session_name IS NOT NULL AND session_date < DATE '2025-12-15'
GROUP BY ALL
