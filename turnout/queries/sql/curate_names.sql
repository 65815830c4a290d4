-- uses: stream_lookup_upserts unmapped_names
WITH saved AS (FROM stream_lookup_upserts WHERE topic = 'name')
SELECT s.club_id, s.session_name AS raw_session_name, lookup_value AS parsed_session_name,
       CASE WHEN decision_id IS NULL THEN 'kept' WHEN m.club_id IS NULL THEN 'added'
            ELSE 'updated' END AS origin
FROM saved s
LEFT JOIN mappings_in_force m ON m.club_id = s.club_id AND m.raw_session_name = s.session_name
UNION ALL
SELECT club_id, session_name, NULL, 'open'
FROM unmapped_names ANTI JOIN saved USING (club_id, session_name)
