-- uses: rounded_monthly_means
-- The year-over-year figures for every allowed window length.
WITH picked AS (
    SELECT *, max(month_start) OVER (PARTITION BY club_id) AS report_month
    FROM rounded_monthly_means SEMI JOIN report_titles USING (club_id, category, session_name)
    WHERE category IN ('Swim', 'Bike', 'Run', 'S&C')
), grid AS (
    SELECT DISTINCT club_id, category, session_name, session_day_of_week, window_length, month_no,
           (report_month - to_months(window_length - month_no))::DATE AS month_start
    FROM picked, range(3, 13) w(window_length), range(1, 13) m(month_no)
    WHERE month_no <= window_length
      AND date_diff('month', picked.month_start, report_month) < window_length
)
SELECT grid.*, session_name || ' (' || left(session_day_of_week, 3) || ')' AS series_label,
       c.mean AS current_avg, p.mean AS prior_avg, round(c.mean - p.mean, 1) AS delta,
       CASE sign(delta) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END AS direction,
       CASE WHEN c.mean IS NULL THEN '—'
            WHEN p.mean IS NULL THEN printf('%.1f', c.mean)
            WHEN delta = 0 THEN printf('%.1f  (0.0)', c.mean)
            ELSE printf('%.1f  (%+.1f)', c.mean, delta) END AS cell_text
FROM grid
LEFT JOIN picked c USING (club_id, category, session_name, session_day_of_week, month_start)
LEFT JOIN (SELECT * REPLACE ((month_start + INTERVAL 1 YEAR)::DATE AS month_start) FROM picked) p
    USING (club_id, category, session_name, session_day_of_week, month_start)
