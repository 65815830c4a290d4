-- uses: unmapped_names nearest_typed_titles
SELECT club_id, session_name,
       coalesce(nearest_title, trim(regexp_replace(session_name, '[\s\v\x85\pZ]+', ' ', 'g'), ' '))
           AS suggested_name,
       similarity, nearest_title IS NULL AS is_new
FROM unmapped_names LEFT JOIN nearest_typed_titles USING (club_id, session_name)
