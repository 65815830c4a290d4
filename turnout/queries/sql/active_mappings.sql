-- uses: mappings_in_force
SELECT * FROM mappings_in_force WHERE parsed_session_name NOT IN ('__SKIP__', raw_session_name)
