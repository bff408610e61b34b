WITH placed AS (
    SELECT result_count, time_bucket(INTERVAL 15 MINUTE, submitted_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM queries
)
SELECT window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_queries,
       count(*) FILTER (result_count = 0) AS zero_result_queries,
       zero_result_queries / total_queries AS zero_result_rate
FROM placed
GROUP BY window_start
