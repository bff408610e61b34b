WITH searches AS (
    SELECT
        list_max(list_filter([0, 100, 200, 400, 800, 1600, 3200], lambda ms: ms <= response_time_ms)) AS from_ms,
        query_id NOT IN (SELECT query_id FROM click_events) AS abandoned
    FROM queries
    WHERE result_count > 0
)
SELECT
    from_ms AS latency_from_ms,
    count(*) AS total_queries,
    count(*) FILTER (abandoned) AS abandoned_queries,
    avg(abandoned::INTEGER) AS abandonment_rate
FROM searches
GROUP BY from_ms
