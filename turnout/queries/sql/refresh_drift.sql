-- uses: combine_exports replay_timely_runs
SELECT club_id, session_name, session_date,
       sum(t.attended)::BIGINT AS timely_attended, sum(r.attended)::BIGINT AS refresh_attended,
       count(*) FILTER (t.attended IS DISTINCT FROM r.attended) AS changed_members
FROM combine_exports r
FULL JOIN replay_timely_runs t USING (club_id, member_name, session_name, session_date)
WHERE session_date < DATE '2025-12-15'
GROUP BY ALL
HAVING changed_members > 0
