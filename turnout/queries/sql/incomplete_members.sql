WITH listed AS (
    SELECT DISTINCT club_id, member_name, session_name, session_date
    FROM attendance
    WHERE member_name IS NOT NULL AND session_name IS NOT NULL
), held AS (SELECT DISTINCT club_id, session_name, session_date FROM listed),
people AS (
    SELECT club_id, member_name, count(*) AS member_sessions,
           min(session_date) AS first_date, max(session_date) AS last_date
    FROM listed
    GROUP BY ALL
)
SELECT club_id, member_name, count(*) AS club_sessions, member_sessions, first_date, last_date,
       count(*) FILTER (session_date BETWEEN first_date AND last_date) - member_sessions
           AS missing_inside,
       count(*) FILTER (session_date NOT BETWEEN first_date AND last_date) AS missing_outside
FROM people JOIN held USING (club_id)
GROUP BY club_id, member_name, member_sessions, first_date, last_date
HAVING count(*) > member_sessions
