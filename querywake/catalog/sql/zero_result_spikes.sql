WITH days AS (
    SELECT submitted_at::DATE AS query_date,
           count(*) AS total_queries,
           count(*) FILTER (result_count = 0) / count(*) AS zero_result_rate
    FROM queries
    GROUP BY ALL
)
SELECT this.query_date, this.total_queries, this.zero_result_rate, avg(earlier.zero_result_rate) AS baseline_rate
FROM days this JOIN days earlier ON earlier.query_date BETWEEN this.query_date - 7 AND this.query_date - 1
GROUP BY 1, 2, 3
HAVING this.zero_result_rate - 1.5 * baseline_rate > 1e-12
