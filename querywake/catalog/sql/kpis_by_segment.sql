WITH searches AS (
    SELECT country_code, device_type, platform, q.user_id, result_count,
           query_id IN (SELECT query_id FROM click_events) AS clicked
    FROM queries q JOIN sessions USING (session_id) JOIN users u ON u.user_id = q.user_id
)
SELECT grouping(country_code, device_type, platform)::INT AS grouping_level,
       country_code,
       device_type,
       platform,
       count(*) AS total_queries,
       count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (clicked) / count(*) AS ctr,
       count(*) FILTER (result_count = 0) / count(*) AS zero_result_rate,
       count(*) FILTER (result_count > 0 AND NOT clicked) / count(*) AS abandonment_rate
FROM searches
GROUP BY CUBE (country_code, device_type, platform)
HAVING count(*) > 0
