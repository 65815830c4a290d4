-- uses: canonicalise_names publish_summary rewrite_name_mappings rewrite_session_types
WITH clubs AS (
    SELECT club_id FROM attendance UNION SELECT club_id FROM name_mappings
    UNION SELECT club_id FROM session_types
), kinds(file_kind, separator, header) AS (
    VALUES ('detail', '|', 'name|session_name|session_date|session_day_of_week|attended'),
           ('summary', '|', 'session_name|session_date|session_day_of_week|attended'),
           ('mappings', ',', 'raw_session_name,parsed_session_name'),
           ('types', ',', 'session_name,category')
), records(club_id, file_kind, day, title, member, mark, cells) AS (
    SELECT club_id, 'detail', session_date, nullif(session_name, ''), nullif(member_name, ''), attended,
           [member_name, session_name, session_date::TEXT, session_day_of_week, attended::TEXT]
    FROM canonicalise_names
    UNION ALL SELECT club_id, 'summary', session_date, session_name, NULL, NULL,
           [session_name, session_date::TEXT, session_day_of_week, attended::TEXT]
    FROM publish_summary
    UNION ALL SELECT club_id, 'mappings', NULL, raw_session_name, NULL, NULL,
           [raw_session_name, parsed_session_name]
    FROM rewrite_name_mappings
    UNION ALL SELECT club_id, 'types', NULL, session_name, NULL, NULL, [session_name, category]
    FROM rewrite_session_types
)
SELECT club_id, file_kind, 0::BIGINT AS record_no, header AS record_text FROM clubs, kinds
UNION ALL
SELECT club_id, file_kind,
       row_number() OVER (PARTITION BY club_id, file_kind ORDER BY day, title, member, mark),
       list_reduce(
           [if(regexp_matches(cell, '["\r\n]') OR contains(cell, separator),
               '"' || replace(cell, '"', '""') || '"', coalesce(cell, '')) FOR cell IN cells],
           lambda a, b: a || separator || b)
FROM records JOIN kinds USING (file_kind)
