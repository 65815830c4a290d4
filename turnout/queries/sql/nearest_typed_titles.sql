-- uses: word_similarity types_in_force
SELECT s.club_id, s.session_name, other_title AS nearest_title, similarity, category
FROM word_similarity s
JOIN types_in_force t ON t.club_id = s.club_id AND t.session_name = s.other_title
WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY s.club_id, s.session_name
                           ORDER BY similarity DESC, other_title) = 1
