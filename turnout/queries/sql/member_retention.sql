WITH people AS (
    SELECT club_id, member_name, list(DISTINCT date_trunc('month', session_date)::DATE) AS seen
    FROM attendance
    WHERE member_name IS NOT NULL AND attended > 0 AND session_date < DATE '2025-12-15'
    GROUP BY ALL
), spans AS (
    SELECT *, list_min(seen) AS cohort_month,
           max(list_max(seen)) OVER (PARTITION BY club_id) AS club_end
    FROM people
), followed AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, club_end)))::INT
                  AS months_since
    FROM spans
), counted AS (
    SELECT club_id, cohort_month, months_since, count(*) AS cohort_size,
           count(*) FILTER (list_contains(seen, (cohort_month + to_months(months_since))::DATE))
               AS active_members
    FROM followed
    GROUP BY ALL
)
SELECT *, active_members / cohort_size AS retention FROM counted
