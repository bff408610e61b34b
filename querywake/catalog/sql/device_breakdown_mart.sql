WITH segments AS (
    SELECT submitted_at::DATE AS summary_date,
           device_type,
           platform,
           count(*) AS query_count,
           count(*) FILTER (query_id IN (SELECT query_id FROM click_events)) AS clicked,
           count(*) FILTER (result_count = 0) AS failed
    FROM queries q JOIN sessions USING (session_id) JOIN users u ON u.user_id = q.user_id
    WHERE device_type IS NOT NULL AND platform IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (clicked, failed),
       (20000 * clicked + query_count) // (2 * query_count) / 10000 AS ctr,
       (20000 * failed + query_count) // (2 * query_count) / 10000 AS zero_result_rate
FROM segments
