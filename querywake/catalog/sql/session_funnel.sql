WITH per_session AS (
    SELECT count(query_id) AS queries_in_session,
           count(*) FILTER (query_id IN (SELECT query_id FROM click_events)) AS clicked,
           epoch_us(max(submitted_at)) - epoch_us(min(submitted_at)) AS micros
    FROM sessions LEFT JOIN queries USING (session_id)
    GROUP BY session_id
),
funnel AS (
    SELECT queries_in_session,
           count(*) AS session_count,
           nullif(count(*) FILTER (clicked = 0), 0) AS abandoned_sessions,
           sum(micros) AS micros
    FROM per_session
    GROUP BY ALL
)
SELECT * EXCLUDE (micros),
       (20000 * abandoned_sessions + session_count) // (2 * session_count) / 100 AS abandonment_rate_pct,
       (micros + 5000 * session_count) // (10000 * session_count) / 100 AS avg_session_duration_secs
FROM funnel
