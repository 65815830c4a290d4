-- uses: stream_lookup_upserts uncategorised_names
WITH saved AS (FROM stream_lookup_upserts WHERE topic = 'category')
SELECT s.club_id, s.session_name, lookup_value AS category,
       CASE WHEN decision_id IS NULL THEN 'kept' WHEN t.club_id IS NULL THEN 'added'
            ELSE 'updated' END AS origin
FROM saved s
LEFT JOIN types_in_force t ON t.club_id = s.club_id AND t.session_name = s.session_name
UNION ALL
SELECT club_id, session_name, NULL, 'open'
FROM uncategorised_names ANTI JOIN saved USING (club_id, session_name)
