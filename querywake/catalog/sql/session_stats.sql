WITH searches AS (
    SELECT *, (SELECT count(DISTINCT click_id) FROM click_events c WHERE c.query_id = q.query_id) AS clicks
    FROM queries q
)
SELECT session_id,
       count(query_id) AS query_count,
       coalesce(sum(clicks), 0)::BIGINT AS click_count,
       max(query_position) AS max_depth,
       min(submitted_at) AS first_query_at,
       max(submitted_at) AS last_query_at
FROM sessions LEFT JOIN searches USING (session_id)
GROUP BY ALL
