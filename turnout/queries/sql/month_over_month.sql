-- uses: rounded_monthly_means
SELECT club_id, category, session_name, session_day_of_week, month_start,
       c.mean AS current_avg, p.mean AS previous_avg, round(c.mean - p.mean, 1) AS delta
FROM rounded_monthly_means c
LEFT JOIN (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start)
           FROM rounded_monthly_means) p
    USING (club_id, category, session_name, session_day_of_week, month_start)
