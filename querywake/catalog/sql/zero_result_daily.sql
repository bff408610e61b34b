WITH days AS (
    SELECT submitted_at::DATE AS query_date,
           count(*) AS total_queries,
           count(*) FILTER (result_count = 0) AS zero_result_queries
    FROM queries
    GROUP BY ALL
)
SELECT *, (20000 * zero_result_queries + total_queries) // (2 * total_queries) / 100 AS zero_result_rate_pct
FROM days
