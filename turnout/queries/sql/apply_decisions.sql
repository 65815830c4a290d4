-- uses: extract_json_pairs
WITH latest AS (
    SELECT *, regexp_replace(coalesce(response, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
                  AS typed
    FROM review_decisions
    QUALIFY row_number() OVER (PARTITION BY reply_id, session_name
                               ORDER BY decided_at DESC, decision_id DESC) = 1
)
SELECT reply_id, club_id, topic, session_name, suggested,
       CASE WHEN typed IS NULL THEN 'pending' WHEN typed = '' THEN 'accepted'
            WHEN typed IN ('s', 'S') THEN 'skipped' ELSE 'overridden' END AS outcome,
       CASE outcome WHEN 'accepted' THEN suggested WHEN 'overridden' THEN typed END
           AS approved_value,
       decision_id, decided_at
FROM extract_json_pairs LEFT JOIN latest USING (reply_id, session_name)
WHERE found_in <> 'rejected'
