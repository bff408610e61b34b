WITH ranks AS (
    SELECT rank, count(DISTINCT result_id) AS shown, count(DISTINCT click_id) AS clicks
    FROM search_results LEFT JOIN click_events USING (result_id)
    GROUP BY ALL
),
depths AS (SELECT max(query_position) AS depth FROM queries GROUP BY session_id),
recent AS (SELECT submitted_at::DATE AS day FROM queries WHERE submitted_at >= TIMESTAMPTZ '2025-01-30 12:00:00+00')
SELECT 'position' AS chart,
       '#' || rank AS label,
       (2000 * clicks + shown) // (2 * shown) / 10 AS value,
       CASE WHEN value > 35 THEN 'high' WHEN value > 15 THEN 'medium' ELSE 'low' END AS tier
FROM ranks
UNION ALL
SELECT 'daily', month(day) || '/' || dayofmonth(day), count(*), NULL FROM recent GROUP BY day
UNION ALL
SELECT 'depth', depth || if(depth = 1, ' query', ' queries'), count(*), NULL FROM depths GROUP BY depth
UNION ALL
SELECT 'devices', coalesce(nullif(device_type, ''), 'unknown'), count(*), NULL
FROM queries JOIN users USING (user_id)
GROUP BY device_type
