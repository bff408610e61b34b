WITH staged AS (
    SELECT *,
           submitted_at::DATE AS day,
           (SELECT count(DISTINCT click_id) FROM click_events c WHERE c.query_id = q.query_id) AS clicks
    FROM queries q SEMI JOIN sessions USING (session_id) SEMI JOIN users USING (user_id)
)
SELECT day AS summary_date,
       count(*) AS total_queries,
       count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions,
       count(*) FILTER (result_count = 0) AS zero_result_queries,
       sum(clicks)::BIGINT AS total_clicks,
       round(quantile_cont(response_time_ms::DOUBLE, 0.95), 2) AS p95_response_time_ms
FROM staged
GROUP BY day
