WITH hours AS (SELECT (range // 24 + 1)::INT AS weekday, (range % 24)::INT AS hour_of_day FROM range(168))
SELECT weekday,
       hour_of_day,
       count(query_id) AS total_queries,
       count(DISTINCT user_id) AS unique_users,
       median(response_time_ms::DOUBLE) AS median_response_time_ms
FROM hours LEFT JOIN queries ON isodow(submitted_at) = weekday AND hour(submitted_at) = hour_of_day
GROUP BY ALL
