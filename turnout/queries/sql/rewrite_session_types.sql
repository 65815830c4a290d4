-- uses: types_in_force
SELECT * REPLACE (nullif(category, '') AS category) FROM types_in_force WHERE session_name <> ''
