-- uses: canonicalise_names types_in_force
WITH marks AS (
    SELECT *, dense_rank() OVER (ORDER BY club_id, session_name, isodow(session_date)) AS id
    FROM canonicalise_names JOIN types_in_force USING (club_id, session_name)
    WHERE member_name IS NOT NULL AND session_date < DATE '2025-12-15'
        AND category NOT IN ('', 'NA', 'Other')
), series AS (
    SELECT id, club_id, session_name, session_day_of_week, category,
           count(DISTINCT member_name) FILTER (attended > 0) AS attenders
    FROM marks GROUP BY ALL
), links AS (
    SELECT DISTINCT id, club_id, category, member_name FROM marks WHERE attended > 0
), rivals AS (
    SELECT a.id, b.id AS rival, count(*) AS shared_attenders
    FROM links a JOIN links b USING (club_id, category, member_name)
    WHERE a.id <> b.id
    GROUP BY a.id, b.id
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY count(*) DESC, b.id) = 1
), held AS (
    SELECT id, date_trunc('week', session_date) AS monday,
           count(DISTINCT member_name) FILTER (attended > 0) AS heads
    FROM marks GROUP BY ALL
), compared AS (
    SELECT r.id, rival, shared_attenders, count(theirs.id) AS weeks_together,
           count(*) - count(theirs.id) AS weeks_alone,
           avg(ours.heads) FILTER (theirs.id IS NOT NULL) AS avg_together,
           avg(ours.heads) FILTER (theirs.id IS NULL) AS avg_alone
    FROM rivals r JOIN held ours ON ours.id = r.id
    LEFT JOIN held theirs ON theirs.id = rival AND theirs.monday = ours.monday
    GROUP BY ALL
)
SELECT s.* EXCLUDE (id), r.session_name AS rival_name, r.session_day_of_week AS rival_day_of_week,
       c.* EXCLUDE (id, rival)
FROM series s LEFT JOIN compared c ON c.id = s.id LEFT JOIN series r ON r.id = c.rival
