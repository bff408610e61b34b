WITH dwell_buckets AS (
    SELECT DISTINCT dwell_time_ms < 5000, dwell_time_ms < 30000, dwell_time_ms < 120000, dwell_time_ms < 600000
    FROM click_events
)
SELECT 'data_top_queries.csv' AS file_name,
       'query_text_normalized,searches,ctr_pct,query_category' AS header,
       least(count(*), 10) AS data_rows
FROM (SELECT DISTINCT query_text_normalized, query_category FROM queries)
UNION ALL
SELECT 'data_daily.csv', 'day,queries,zero_pct', count(DISTINCT submitted_at::DATE)
FROM queries
WHERE submitted_at >= TIMESTAMPTZ '2025-01-30 12:00:00+00'
UNION ALL
SELECT 'data_position_bias.csv', 'position,shown,clicks,ctr_pct', count(DISTINCT rank) FROM search_results
UNION ALL
SELECT 'data_dwell.csv', 'bucket,clicks', count(*) FROM dwell_buckets
UNION ALL
SELECT 'data_depth.csv', 'depth,sessions', count(*)
FROM (SELECT DISTINCT max(query_position) FROM queries GROUP BY session_id)
UNION ALL
SELECT 'data_devices.csv', 'device_type,queries', count(*)
FROM (SELECT DISTINCT device_type FROM users SEMI JOIN queries USING (user_id))
UNION ALL
SELECT 'data_kpis.csv', 'total_queries,overall_ctr,zero_result_rate,abandonment_rate', 1
