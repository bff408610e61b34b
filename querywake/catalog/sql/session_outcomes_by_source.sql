SELECT
    session_source,
    platform,
    count(DISTINCT s.session_id) AS session_count,
    count(DISTINCT q.session_id) AS searching_sessions,
    count(DISTINCT q.session_id) FILTER (click_id IS NOT NULL) AS successful_sessions,
    count(DISTINCT q.query_id) / nullif(searching_sessions, 0) AS queries_per_session,
    successful_sessions / nullif(searching_sessions, 0) AS success_rate
FROM sessions s
LEFT JOIN queries q ON q.session_id = s.session_id
LEFT JOIN click_events c ON c.query_id = q.query_id
GROUP BY session_source, platform
