-- uses: title_words
SELECT club_id, a.session_name, b.session_name AS other_title,
       len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
FROM title_words a JOIN title_words b USING (club_id)
WHERE list_has_any(a.words, b.words)
