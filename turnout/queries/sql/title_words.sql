SELECT club_id, session_name,
       list_distinct([lower(run) FOR run IN regexp_extract_all(session_name, '[\pL\p{Nd}]+')])
           AS words
FROM (SELECT club_id, session_name FROM attendance
      UNION SELECT club_id, session_name FROM session_types
      UNION SELECT club_id, parsed_session_name FROM name_mappings)
