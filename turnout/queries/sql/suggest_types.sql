-- uses: uncategorised_names nearest_typed_titles
SELECT club_id, session_name,
       if(category NOT IN ('', 'NA'), category, 'Other') AS suggested_category,
       nearest_title, similarity
FROM uncategorised_names LEFT JOIN nearest_typed_titles USING (club_id, session_name)
