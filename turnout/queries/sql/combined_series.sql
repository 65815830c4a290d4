WITH months AS (
    SELECT club_id, series_name, session_day_of_week,
           date_trunc('month', session_date)::DATE AS month_start,
           count(DISTINCT session_date) AS session_dates, sum(attended)::BIGINT AS total_attended,
           round_even(10 * sum(attended) / count(DISTINCT session_date), 0) / 10 AS current_avg
    FROM session_counts
    JOIN (SELECT DISTINCT club_id, session_name, series_name FROM report_titles)
        USING (club_id, session_name)
    WHERE series_name IS NOT NULL
    GROUP BY ALL
)
SELECT c.*,
       max(e.current_avg) FILTER (date_diff('month', e.month_start, c.month_start) = 1)
           AS previous_avg,
       max(e.current_avg) FILTER (date_diff('month', e.month_start, c.month_start) = 12)
           AS prior_avg
FROM months c JOIN months e USING (club_id, series_name, session_day_of_week)
GROUP BY ALL
