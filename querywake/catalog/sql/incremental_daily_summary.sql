WITH staged AS (
    SELECT *,
           submitted_at::DATE AS day,
           (SELECT count(DISTINCT click_id) FROM click_events c WHERE c.query_id = q.query_id) AS clicks
    FROM queries q SEMI JOIN sessions USING (session_id) SEMI JOIN users USING (user_id)
),
changed AS (
    SELECT query_id FROM queries WHERE received_at >= TIMESTAMPTZ '2025-02-26 00:00:00+00'
    UNION
    SELECT query_id FROM click_events WHERE received_at >= TIMESTAMPTZ '2025-02-26 00:00:00+00'
)
SELECT day AS summary_date,
       count(*) AS total_queries,
       count(DISTINCT user_id) AS unique_users,
       sum(clicks)::BIGINT AS total_clicks,
       count(*) FILTER (result_count > 0 AND clicks = 0) AS abandoned_queries,
       (20000 * count(*) FILTER (clicks > 0) + count(*)) // (2 * count(*)) / 10000 AS overall_ctr,
       round(quantile_cont(response_time_ms::DOUBLE, 0.95), 2) AS p95_response_time_ms,
       bool_or(query_id IN (SELECT query_id FROM changed)) AS refreshed
FROM staged
GROUP BY day
