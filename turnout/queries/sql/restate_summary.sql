-- uses: canonicalise_names stream_lookup_upserts
WITH before_review AS (
    SELECT club_id, session_name, session_date, sum(attended)::BIGINT AS old_attended
    FROM canonicalise_names
    WHERE session_name IS NOT NULL
    GROUP BY ALL
), after_review AS (
    SELECT club_id, coalesce(nullif(lookup_value, '__SKIP__'), a.session_name) AS session_name,
           session_date, sum(attended)::BIGINT AS new_attended
    FROM attendance a
    LEFT JOIN (FROM stream_lookup_upserts WHERE topic = 'name') USING (club_id, session_name)
    WHERE a.session_name IS NOT NULL
    GROUP BY ALL
)
SELECT club_id, session_name, session_date,
       CASE WHEN old_attended IS NULL THEN 'insert' WHEN new_attended IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       old_attended, new_attended
FROM before_review FULL JOIN after_review USING (club_id, session_name, session_date)
WHERE old_attended IS DISTINCT FROM new_attended
