SELECT 'users' AS tbl, count(*) AS row_count FROM users
UNION ALL SELECT 'sessions', count(*) FROM sessions
UNION ALL SELECT 'queries', count(*) FROM queries
UNION ALL SELECT 'search_results', count(*) FROM search_results
UNION ALL SELECT 'click_events', count(DISTINCT click_id) FROM click_events
