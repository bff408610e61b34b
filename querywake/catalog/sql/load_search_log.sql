WITH loaded_sessions AS (SELECT * FROM sessions SEMI JOIN users USING (user_id)),
loaded_queries AS (SELECT * FROM queries SEMI JOIN loaded_sessions USING (session_id) SEMI JOIN users USING (user_id)),
loaded_results AS (SELECT * FROM search_results SEMI JOIN loaded_queries USING (query_id)),
loaded_clicks AS (
    SELECT DISTINCT *
    FROM click_events
    SEMI JOIN loaded_queries USING (query_id)
    SEMI JOIN loaded_results USING (result_id)
    SEMI JOIN users USING (user_id)
),
counts (tbl, row_count, offered) AS (
    SELECT 'users', count(*), count(*) FROM users
    UNION ALL SELECT 'sessions', count(*), (SELECT count(*) FROM sessions) FROM loaded_sessions
    UNION ALL SELECT 'queries', count(*), (SELECT count(*) FROM queries) FROM loaded_queries
    UNION ALL SELECT 'search_results', count(*), (SELECT count(*) FROM search_results) FROM loaded_results
    UNION ALL SELECT 'click_events', count(*), (SELECT count(DISTINCT click_id) FROM click_events) FROM loaded_clicks
)
SELECT tbl, row_count, offered - row_count AS rejected_rows FROM counts
