SELECT club_id, session_name, category
FROM session_types
WHERE session_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY club_id, session_name ORDER BY line_id DESC) = 1
