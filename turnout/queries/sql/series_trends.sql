-- uses: stream_monthly_trend
WITH placed AS (
    SELECT *, date_diff('month', max(month_start) OVER (PARTITION BY club_id), month_start) AS x
    FROM stream_monthly_trend
), fitted AS (
    SELECT club_id, category, session_name, session_day_of_week, max(last_date) AS last_date,
           (count(*) FILTER (x > -12))::INT AS months_held,
           regr_slope(avg_attended, x) FILTER (x > -12) AS slope, max(x) > -6 AS is_active
    FROM placed
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN months_held >= 3 THEN if(abs(slope) <= 1e-9, 0, slope) END AS slope)
FROM fitted
