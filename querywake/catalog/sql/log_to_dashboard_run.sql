WITH loaded_sessions AS (SELECT * FROM sessions SEMI JOIN users USING (user_id)),
loaded_queries AS (SELECT * FROM queries SEMI JOIN loaded_sessions USING (session_id) SEMI JOIN users USING (user_id)),
loaded_results AS (SELECT * FROM search_results SEMI JOIN loaded_queries USING (query_id)),
loaded_clicks AS (
    SELECT DISTINCT *
    FROM click_events
    SEMI JOIN loaded_queries USING (query_id)
    SEMI JOIN loaded_results USING (result_id)
    SEMI JOIN users USING (user_id)
)
SELECT count(*) AS loaded_queries,
       (SELECT count(*) FROM loaded_clicks) AS loaded_clicks,
       count(*) AS mart_queries,
       (SELECT count(*) FROM loaded_clicks) AS mart_clicks,
       count(DISTINCT submitted_at::DATE) AS mart_days,
       count(*) AS report_queries,
       count(*) AS exported_queries,
       (SELECT count(*) FROM loaded_clicks) AS exported_clicks
FROM loaded_queries
