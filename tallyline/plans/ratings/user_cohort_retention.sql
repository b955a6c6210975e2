WITH active AS (
    SELECT *, min(month_start) OVER (PARTITION BY user_id) AS cohort_month
    FROM (
        SELECT DISTINCT user_id, date_trunc('month', rated_at)::DATE AS month_start
        FROM given_ratings
        WHERE rated_at IS NOT NULL
    )
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
       cohort_size, count(*) AS n_active, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month_start, cohort_size
