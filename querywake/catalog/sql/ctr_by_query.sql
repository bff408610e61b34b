WITH counts AS (
    SELECT query_text_normalized,
           count(*) AS total_queries,
           count(*) FILTER (query_id IN (SELECT query_id FROM click_events)) AS queries_with_clicks
    FROM queries
    WHERE result_count > 0
    GROUP BY ALL
)
SELECT *, (20000 * queries_with_clicks + total_queries) // (2 * total_queries) / 100 AS ctr_percent
FROM counts
WHERE total_queries >= 2
