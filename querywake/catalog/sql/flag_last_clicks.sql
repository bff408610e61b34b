WITH searches AS (
    SELECT query_id, session_id, query_position = max(query_position) OVER (PARTITION BY session_id) AS is_last_click
    FROM queries
)
SELECT DISTINCT click_id, query_id, session_id, is_last_click FROM click_events LEFT JOIN searches USING (query_id)
