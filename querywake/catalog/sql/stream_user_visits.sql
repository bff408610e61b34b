WITH pauses AS (
    SELECT *, epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER in_order) AS pause_micros
    FROM queries
    WINDOW in_order AS (PARTITION BY user_id ORDER BY submitted_at)
),
numbered AS (
    SELECT *, count(*) FILTER (pause_micros > 1800000000) OVER (PARTITION BY user_id ORDER BY submitted_at) AS visit
    FROM pauses
)
SELECT user_id,
       min(submitted_at) AS visit_start,
       max(submitted_at) AS visit_end,
       count(*) AS query_count,
       count(*) FILTER (result_count = 0) AS zero_result_queries
FROM numbered
GROUP BY user_id, visit
