-- uses: yoy_windows
SELECT club_id, category, series_label, c.month_start, c.current_avg,
       p.current_avg AS previous_avg, c.prior_avg,
       round(c.current_avg - p.current_avg, 1) AS mom_delta, c.delta AS yoy_delta,
       c.current_avg IS NULL AS did_not_run,
       coalesce(c.current_avg = max(c.current_avg) OVER (PARTITION BY club_id, category), false)
           AS is_strongest,
       coalesce(c.delta < 0 AND c.delta = min(c.delta) OVER (PARTITION BY club_id), false)
           AS is_main_decline
FROM yoy_windows c JOIN yoy_windows p USING (club_id, category, series_label, window_length)
WHERE window_length = 6 AND c.month_no = 6 AND p.month_no = 5
  AND coalesce(c.current_avg, p.current_avg) IS NOT NULL
