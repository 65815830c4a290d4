-- uses: active_mappings types_in_force
SELECT club_id, raw_session_name AS session_name, 'mapping_conflict' AS finding
FROM name_mappings a JOIN name_mappings b USING (club_id, raw_session_name)
WHERE a.parsed_session_name IS DISTINCT FROM b.parsed_session_name
UNION
SELECT club_id, session_name, 'type_conflict'
FROM session_types a JOIN session_types b USING (club_id, session_name)
WHERE a.category IS DISTINCT FROM b.category
UNION
SELECT a.club_id, a.raw_session_name, 'chain'
FROM active_mappings a
JOIN active_mappings b ON b.club_id = a.club_id AND b.raw_session_name = a.parsed_session_name
UNION
SELECT a.club_id, raw_session_name, 'untyped_target'
FROM active_mappings a
ANTI JOIN session_types t ON t.club_id = a.club_id AND t.session_name = a.parsed_session_name
UNION
SELECT m.club_id, raw_session_name, 'unused'
FROM mappings_in_force m
ANTI JOIN attendance a ON a.club_id = m.club_id AND a.session_name = m.raw_session_name
UNION
SELECT a.club_id, a.session_name, 'case_clash'
FROM types_in_force a
JOIN types_in_force b ON b.club_id = a.club_id AND lower(b.session_name) = lower(a.session_name)
WHERE a.category IS DISTINCT FROM b.category
