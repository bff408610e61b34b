WITH searches AS (SELECT result_count, query_id IN (SELECT query_id FROM click_events) AS clicked FROM queries),
shares (metric, part, whole) AS (
    SELECT 'overall_ctr', count(*) FILTER (clicked), count(*) FROM searches
    UNION ALL SELECT 'zero_result_rate', count(*) FILTER (result_count = 0), count(*) FROM searches
    UNION ALL SELECT 'abandonment_rate', count(*) FILTER (NOT clicked), count(*) FROM searches WHERE result_count > 0
)
SELECT metric, tenths / 10 AS value, tenths // 10 || if(tenths % 10 = 0, '', '.' || tenths % 10) || '%' AS label
FROM (SELECT metric, (2000 * part + whole) // nullif(2 * whole, 0) AS tenths FROM shares)
UNION ALL
SELECT 'total_queries', total, if(total < 1000, total::VARCHAR, hundreds // 10 || '.' || hundreds % 10 || 'K')
FROM (SELECT count(*) AS total, (count(*) + 50) // 100 AS hundreds FROM searches)
