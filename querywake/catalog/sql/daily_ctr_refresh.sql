WITH counts AS (
    SELECT submitted_at::DATE AS query_date,
           query_text_normalized,
           count(*) AS total_queries,
           count(*) FILTER (query_id IN (SELECT query_id FROM click_events)) AS clicked_queries
    FROM queries
    WHERE result_count > 0
    GROUP BY ALL
)
SELECT *, (20000 * clicked_queries + total_queries) // (2 * total_queries) / 10000 AS ctr FROM counts
