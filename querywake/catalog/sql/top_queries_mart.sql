WITH clicks AS (
    SELECT query_id, avg(dwell_time_ms) AS dwell FROM (SELECT DISTINCT * FROM click_events) GROUP BY ALL
),
texts AS (
    SELECT query_text_normalized,
           count(*) AS n,
           count(DISTINCT user_id) AS unique_users,
           count(clicks.query_id) AS clicked,
           round(fsum(dwell) * 1e6)::HUGEINT AS dwell_millionths,
           nullif(count(dwell), 0) AS dwelled,
           count(*) FILTER (result_count = 0) AS zero_result_count
    FROM queries SEMI JOIN sessions USING (session_id) SEMI JOIN users USING (user_id)
    LEFT JOIN clicks USING (query_id)
    WHERE submitted_at::DATE >= DATE '2025-02-22'
    GROUP BY ALL
)
SELECT query_text_normalized,
       DATE '2025-02-22' AS window_start,
       DATE '2025-03-01' AS window_end,
       n AS search_volume,
       unique_users,
       (20000 * clicked + n) // (2 * n) / 10000 AS ctr,
       (dwell_millionths + sign(dwell_millionths) * 5000 * dwelled) // (10000 * dwelled) / 100 AS avg_dwell_ms,
       zero_result_count,
       (rank() OVER (ORDER BY n DESC))::INT AS rank
FROM texts
ORDER BY n DESC, query_text_normalized
LIMIT 1000
