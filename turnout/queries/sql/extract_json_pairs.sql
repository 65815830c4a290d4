WITH readings AS (
    SELECT reply_id, unnest([1, 2, 3]) AS attempt, unnest(['whole', 'fence', 'braces']) AS found_in,
           regexp_replace(
               unnest([reply_text,
                       regexp_extract(reply_text, '(?s)```(?:json)?(.*?)```', 1),
                       regexp_extract(reply_text, '(?s)\{.*\}')]),
               '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS body
    FROM suggestion_replies
), objects AS MATERIALIZED (
    SELECT reply_id, arg_min(found_in, attempt) AS found_in, arg_min(body, attempt) AS body
    FROM readings
    WHERE starts_with(body, '{') AND json_valid(body)
      -- DuckDB tolerates trailing commas, NaN and Infinity.
      AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'),
                             '(?i),\s*[\]}]|nan|inf')
    GROUP BY reply_id
), pairs AS (
    SELECT reply_id, found_in, e.key AS session_name, e.value ->> '$' AS suggested, e.type AS kind
    FROM objects, json_each(body) e
    QUALIFY row_number() OVER (PARTITION BY reply_id, e.key ORDER BY e.id DESC) = 1
)
SELECT reply_id, club_id, topic, found_in, session_name, suggested
FROM suggestion_replies JOIN pairs USING (reply_id)
WHERE kind = 'VARCHAR'
UNION ALL
SELECT reply_id, club_id, topic, 'rejected', NULL, NULL
FROM suggestion_replies ANTI JOIN objects USING (reply_id)
