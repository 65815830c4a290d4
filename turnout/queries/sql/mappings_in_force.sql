SELECT club_id, raw_session_name, parsed_session_name
FROM name_mappings
WHERE raw_session_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY club_id, raw_session_name ORDER BY line_id DESC) = 1
