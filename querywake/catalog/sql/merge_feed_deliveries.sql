WITH winners AS (
    SELECT query_id, session_id, user_id, submitted_at,
           try_cast(regexp_extract(result_count, '^ *([0-9]{1,9}) *$', 1) AS INT) AS result_count,
           try_cast(regexp_extract(response_time_ms, '^ *([0-9]{1,9}) *$', 1) AS INT) AS response_time_ms,
           event_id
    FROM query_feed
    WHERE query_id IS NOT NULL AND session_id IS NOT NULL AND user_id IS NOT NULL
      AND query_text IS NOT NULL AND submitted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY received_at DESC, event_id DESC) = 1
)
SELECT * FROM winners ANTI JOIN queries USING (query_id)
UNION ALL
SELECT query_id, q.session_id, q.user_id, q.submitted_at, w.result_count, w.response_time_ms, event_id
FROM queries q JOIN winners w USING (query_id)
UNION ALL
SELECT query_id, session_id, user_id, submitted_at, result_count, response_time_ms, NULL
FROM queries ANTI JOIN winners USING (query_id)
