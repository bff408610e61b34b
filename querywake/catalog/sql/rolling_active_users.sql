WITH activity AS (SELECT DISTINCT user_id, submitted_at::DATE AS day FROM queries),
dates AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date FROM activity)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (day = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day >= activity_date - 6) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM dates LEFT JOIN activity ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
