WITH foreign_keys (table_name, column_name, parent_table, used) AS (
    SELECT 'sessions', 'user_id', 'users', list(user_id) FROM sessions
    UNION ALL SELECT 'queries', 'user_id', 'users', list(user_id) FROM queries
    UNION ALL SELECT 'click_events', 'user_id', 'users', list(user_id) FROM click_events
    UNION ALL SELECT 'queries', 'session_id', 'sessions', list(session_id) FROM queries
    UNION ALL SELECT 'queries', 'parent_query_id', 'queries', list(parent_query_id) FROM queries
    UNION ALL SELECT 'search_results', 'query_id', 'queries', list(query_id) FROM search_results
    UNION ALL SELECT 'click_events', 'query_id', 'queries', list(query_id) FROM click_events
    UNION ALL SELECT 'click_events', 'result_id', 'search_results', list(result_id) FROM click_events
),
known (parent_table, id, found) AS (
    SELECT 'users', user_id, true FROM users
    UNION ALL SELECT 'sessions', session_id, true FROM sessions
    UNION ALL SELECT 'queries', query_id, true FROM queries
    UNION ALL SELECT 'search_results', result_id, true FROM search_results
),
uses AS (SELECT * EXCLUDE (used), unnest(coalesce(used, [NULL])) AS id FROM foreign_keys)
SELECT table_name, column_name, parent_table,
       count(id) AS checked_rows,
       count(id) FILTER (found IS NULL) AS violations,
       count(DISTINCT id) FILTER (found IS NULL) AS missing_keys
FROM uses LEFT JOIN known USING (parent_table, id)
GROUP BY ALL
