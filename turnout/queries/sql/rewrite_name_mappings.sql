-- uses: mappings_in_force
SELECT club_id, raw_session_name, nullif(m.parsed_session_name, '') AS parsed_session_name,
       CASE coalesce(m.parsed_session_name, '')
           WHEN '__SKIP__' THEN 'skip' WHEN '' THEN 'blank' ELSE 'active' END AS mapping_kind
FROM mappings_in_force m
WHERE raw_session_name <> ''
