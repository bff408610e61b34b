WITH dates AS (
    SELECT unnest(generate_series(min(submitted_at::DATE), max(submitted_at::DATE), INTERVAL 1 DAY))::DATE AS day
    FROM queries
),
grid AS (
    SELECT query_category, unnest((SELECT list(day) FROM dates)) AS query_date
    FROM (SELECT DISTINCT query_category FROM queries)
)
SELECT grid.query_category,
       query_date,
       count(*) FILTER (submitted_at::DATE = query_date) AS total_queries,
       count(*) FILTER (submitted_at::DATE = query_date AND result_count = 0) AS zero_result_queries,
       count(query_id) AS queries_7d,
       count(*) FILTER (result_count = 0) / nullif(count(query_id), 0) AS zero_result_rate_7d
FROM grid
LEFT JOIN queries q
    ON q.query_category IS NOT DISTINCT FROM grid.query_category
    AND submitted_at::DATE BETWEEN query_date - 6 AND query_date
GROUP BY grid.query_category, query_date
