-- uses: enrich_sessions
WITH offered AS (
    SELECT club_id, session_date,
           unnest(['category', 'year', 'title', 'series']) AS choice_type,
           unnest([NULL, NULL, e.category, e.category]) AS category,
           unnest([e.category, strftime(session_date, '%Y'), session_name,
                   session_name || ' (' || session_day_of_week || ')']) AS choice
    FROM enrich_sessions e
)
SELECT club_id, choice_type, category, choice,
       row_number() OVER (PARTITION BY club_id, choice_type, category ORDER BY choice)::INT
           AS sort_no,
       min(session_date) AS first_date, max(session_date) AS last_date
FROM offered
WHERE choice IS NOT NULL
GROUP BY club_id, choice_type, category, choice
