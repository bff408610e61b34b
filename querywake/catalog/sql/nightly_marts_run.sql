WITH staged AS (
    SELECT submitted_at::DATE AS day, query_text_normalized, device_type, platform
    FROM queries q JOIN sessions USING (session_id) JOIN users u ON u.user_id = q.user_id
),
top_texts AS (
    SELECT count(*) AS n FROM staged WHERE day >= DATE '2025-02-22' GROUP BY query_text_normalized ORDER BY n DESC LIMIT 1000
),
segments AS (
    SELECT count(*) AS n
    FROM staged
    WHERE device_type IS NOT NULL AND platform IS NOT NULL
    GROUP BY day, device_type, platform
)
SELECT 'stg_query_events' AS table_name, count(*) AS row_count, count(*) AS query_total FROM staged
UNION ALL SELECT 'mart_daily_search_summary', count(DISTINCT day), count(*) FROM staged
UNION ALL SELECT 'mart_top_queries', count(*), coalesce(sum(n), 0)::BIGINT FROM top_texts
UNION ALL SELECT 'mart_daily_device_breakdown', count(*), coalesce(sum(n), 0)::BIGINT FROM segments
UNION ALL SELECT 'run_log', 2, 2 * count(*) FROM staged
