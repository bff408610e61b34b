WITH dwells AS (SELECT query_id, list(dwell_time_ms) AS dwells FROM (SELECT DISTINCT * FROM click_events) GROUP BY ALL)
SELECT query_id, session_id, q.user_id, query_text_normalized, submitted_at,
       submitted_at::DATE AS query_date,
       date_trunc('week', submitted_at) AS query_week,
       date_trunc('month', submitted_at) AS query_month,
       result_count, response_time_ms, is_reformulation, query_category, query_position,
       country_code, device_type, user_type, platform, session_source,
       coalesce(len(dwells), 0) AS click_count,
       list_avg(dwells) AS avg_dwell_ms,
       list_max(dwells) AS max_dwell_ms,
       (result_count = 0) IS TRUE AS is_zero_result,
       (result_count > 0 AND dwells IS NULL) IS TRUE AS is_abandoned
FROM queries q
JOIN sessions USING (session_id)
JOIN users u ON u.user_id = q.user_id
LEFT JOIN dwells USING (query_id)
