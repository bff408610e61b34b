WITH members AS (SELECT user_id, date_trunc('week', first_seen_at) AS cohort_week FROM users),
active AS (
    SELECT DISTINCT user_id, cohort_week, ((submitted_at::DATE - cohort_week::DATE) // 7)::INT AS weeks_since_cohort
    FROM members JOIN queries USING (user_id)
    WHERE submitted_at >= cohort_week
)
SELECT cohort_week, weeks_since_cohort, count(*) AS cohort_size, count(*) AS retained_users,
       100::DOUBLE AS retention_rate_pct
FROM active
GROUP BY cohort_week, weeks_since_cohort
UNION ALL
SELECT cohort_week, NULL, count(*), 0, 0 FROM members ANTI JOIN active USING (user_id) GROUP BY cohort_week
