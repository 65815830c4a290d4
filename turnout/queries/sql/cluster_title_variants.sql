-- uses: word_similarity
WITH RECURSIVE titles AS (
    SELECT club_id, session_name, count(DISTINCT session_date) AS session_dates
    FROM attendance
    WHERE session_name IS NOT NULL
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT s.*, t.session_dates
    FROM word_similarity s JOIN titles t ON t.club_id = s.club_id AND t.session_name = other_title
    WHERE similarity >= 2 / 3
), reached AS (
    SELECT *, session_name AS kin, session_dates AS kin_dates FROM titles
    UNION
    SELECT r.club_id, r.session_name, r.session_dates, l.other_title, l.session_dates
    FROM reached r JOIN links l ON l.club_id = r.club_id AND l.session_name = r.kin
)
SELECT club_id, session_name, session_dates,
       first(kin ORDER BY kin_dates DESC, kin) AS group_name, count(*) AS group_size
FROM reached
GROUP BY ALL
