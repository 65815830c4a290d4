-- uses: active_mappings
WITH RECURSIVE walks AS (
    SELECT *, parsed_session_name AS reached, [raw_session_name] AS visited FROM active_mappings
    UNION ALL
    SELECT w.club_id, w.raw_session_name, w.parsed_session_name, m.parsed_session_name,
           list_append(visited, reached)
    FROM walks w JOIN active_mappings m ON m.club_id = w.club_id AND m.raw_session_name = reached
    WHERE NOT list_contains(visited, reached)
)
SELECT club_id, raw_session_name, parsed_session_name,
       if(list_contains(visited, reached), NULL, reached) AS final_name,
       if(list_contains(visited, reached), NULL, len(visited))::INT AS hops,
       list_contains(visited, reached) AS loops
FROM walks
QUALIFY row_number() OVER (PARTITION BY club_id, raw_session_name ORDER BY len(visited) DESC) = 1
