-- uses: yoy_windows
SELECT club_id, category, session_name, session_day_of_week, series_label, month_start,
       current_avg, prior_avg, delta, direction
FROM yoy_windows
WHERE window_length = 6
