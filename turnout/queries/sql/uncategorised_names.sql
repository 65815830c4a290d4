-- uses: canonicalise_names
SELECT a.club_id, a.session_name, count(DISTINCT a.raw_session_name) AS raw_title_count,
       count(DISTINCT session_date) AS session_dates, sum(attended)::BIGINT AS total_attended
FROM canonicalise_names a
ANTI JOIN session_types t ON t.club_id = a.club_id AND t.session_name = a.session_name
ANTI JOIN (FROM mappings_in_force WHERE parsed_session_name = '__SKIP__') m
    ON m.club_id = a.club_id AND m.raw_session_name = a.session_name
WHERE a.session_name IS NOT NULL
GROUP BY ALL
