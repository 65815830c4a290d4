-- uses: sessions_in_views
SELECT view_id, club_id, count(attended) AS total_sessions,
       coalesce(sum(attended), 0)::BIGINT AS total_attended,
       sum(attended) / count(attended) AS avg_attended,
       format('{:,}', total_sessions) AS sessions_text,
       format('{:,}', total_attended) AS attended_text,
       printf('%.1f', avg_attended) AS avg_text,
       strftime(min(session_date), '%b %Y') || ' – ' || strftime(max(session_date), '%b %Y')
           AS range_text
FROM saved_views LEFT JOIN sessions_in_views USING (view_id, club_id)
GROUP BY view_id, club_id
