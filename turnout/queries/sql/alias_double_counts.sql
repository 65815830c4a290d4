-- uses: canonicalise_names
WITH present AS (
    SELECT *, count(*) OVER (PARTITION BY club_id, member_name, session_name, session_date) AS times
    FROM canonicalise_names
    WHERE attended > 0 AND member_name IS NOT NULL AND session_name IS NOT NULL
)
SELECT club_id, session_name, session_date, count(*) AS present_rows,
       count(DISTINCT member_name) AS present_members,
       count(DISTINCT member_name) FILTER (times > 1) AS doubled_members,
       list_sort(list(DISTINCT raw_session_name)) AS raw_titles
FROM present
GROUP BY ALL
HAVING doubled_members > 0
