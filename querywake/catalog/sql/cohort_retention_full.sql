WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT user_id, date_trunc('week', first_seen_at) AS cohort_week FROM users)
),
curves AS (
    SELECT cohort_week,
           ((submitted_at::DATE - cohort_week::DATE) // 7)::INT AS weeks_since_cohort,
           cohort_size,
           count(DISTINCT user_id) AS retained_users
    FROM members JOIN queries USING (user_id)
    WHERE submitted_at >= cohort_week
    GROUP BY ALL
)
SELECT *, (20000 * retained_users + cohort_size) // (2 * cohort_size) / 100 AS retention_rate_pct FROM curves
