WITH staged AS (
    SELECT submitted_at::DATE AS day, query_text_normalized, device_type, platform,
           submitted_at::DATE < DATE '2025-02-26' OR received_at < TIMESTAMPTZ '2025-02-28 00:00:00+00' AS in_first_run,
           (SELECT count(DISTINCT click_id) FROM click_events c WHERE c.query_id = q.query_id) AS clicks
    FROM queries q JOIN sessions s ON s.session_id = q.session_id JOIN users u ON u.user_id = q.user_id
), texts AS (
    SELECT DATE '2025-02-21' AS window_start, count(*) AS volume
    FROM staged WHERE in_first_run AND day >= DATE '2025-02-21' GROUP BY query_text_normalized
    UNION ALL
    SELECT DATE '2025-02-22', count(*) FROM staged WHERE day >= DATE '2025-02-22' GROUP BY query_text_normalized
)
SELECT 'stg_query_events' AS table_name, day, count(*) AS row_count, count(*) AS query_total,
       sum(clicks)::BIGINT AS click_total
FROM staged GROUP BY day
UNION ALL
SELECT 'mart_daily_search_summary', day, 1, count(*), sum(clicks)::BIGINT FROM staged GROUP BY day
UNION ALL
SELECT CASE WHEN device_type IS NULL OR platform IS NULL THEN 'device_quarantine' ELSE 'mart_daily_device_breakdown' END,
       day, count(*), sum(volume)::BIGINT, NULL
FROM (SELECT day, device_type, platform, count(*) AS volume FROM staged GROUP BY ALL) GROUP BY 1, 2
UNION ALL
SELECT 'mart_top_queries', window_start, count(*), sum(volume)::BIGINT, NULL
FROM (SELECT * FROM texts QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY volume DESC) <= 1000)
GROUP BY window_start
UNION ALL
SELECT 'run_log', DATE '2025-02-28', 1, count(*), NULL FROM staged WHERE in_first_run
UNION ALL
SELECT 'run_log', DATE '2025-03-01', 1, count(*), NULL FROM staged WHERE day >= DATE '2025-02-26'
