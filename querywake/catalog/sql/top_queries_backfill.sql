WITH staged AS (
    SELECT *,
           submitted_at::DATE AS day,
           (SELECT count(DISTINCT click_id) FROM click_events c WHERE c.query_id = q.query_id) AS clicks
    FROM queries q SEMI JOIN sessions USING (session_id) SEMI JOIN users USING (user_id)
),
windows AS (
    SELECT query_text_normalized,
           window_end - 7 AS window_start,
           window_end,
           count(*) AS search_volume,
           count(DISTINCT user_id) AS unique_users,
           (20000 * count(*) FILTER (clicks > 0) + count(*)) // (2 * count(*)) / 10000 AS ctr
    FROM (SELECT DISTINCT day AS window_end FROM staged) JOIN staged ON day BETWEEN window_end - 7 AND window_end
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY window_end ORDER BY search_volume DESC))::INT AS rank
FROM windows
QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY search_volume DESC, query_text_normalized) <= 1000
