SELECT 'users' AS table_name, 'device_type' AS column_name, 'not_null' AS rule, count(*) AS violations
    FROM users WHERE device_type IS NULL
UNION ALL SELECT 'sessions', 'platform', 'not_null', count(*) FROM sessions WHERE platform IS NULL
UNION ALL SELECT 'queries', 'result_count', 'not_null', count(*) FROM queries WHERE result_count IS NULL
UNION ALL SELECT 'queries', 'query_category', 'not_null', count(*) FROM queries WHERE query_category IS NULL
UNION ALL SELECT 'users', 'user_id', 'unique', count(*) - count(DISTINCT user_id) FROM users
UNION ALL SELECT 'sessions', 'session_id', 'unique', count(*) - count(DISTINCT session_id) FROM sessions
UNION ALL SELECT 'queries', 'query_id', 'unique', count(*) - count(DISTINCT query_id) FROM queries
UNION ALL SELECT 'search_results', 'result_id', 'unique', count(*) - count(DISTINCT result_id) FROM search_results
UNION ALL SELECT 'click_events', 'click_id', 'unique', count(*) - count(DISTINCT click_id) FROM click_events
UNION ALL SELECT 'users', 'user_type', 'accepted_values', count(*)
    FROM users WHERE user_type NOT IN ('registered', 'anonymous')
UNION ALL SELECT 'users', 'device_type', 'accepted_values', count(*)
    FROM users WHERE device_type NOT IN ('desktop', 'mobile', 'tablet')
UNION ALL SELECT 'sessions', 'platform', 'accepted_values', count(*)
    FROM sessions WHERE platform NOT IN ('web', 'ios', 'android')
UNION ALL SELECT 'sessions', 'session_source', 'accepted_values', count(*)
    FROM sessions WHERE session_source NOT IN ('organic', 'direct', 'referral')
UNION ALL SELECT 'queries', 'query_category', 'accepted_values', count(*)
    FROM queries WHERE query_category NOT IN ('informational', 'navigational', 'transactional')
UNION ALL SELECT 'search_results', 'result_type', 'accepted_values', count(*)
    FROM search_results WHERE result_type NOT IN ('organic', 'featured_snippet')
UNION ALL SELECT 'users', 'device_type', 'max_length', count(*) FROM users WHERE length(device_type) > 20
UNION ALL SELECT 'sessions', 'platform', 'max_length', count(*) FROM sessions WHERE length(platform) > 20
