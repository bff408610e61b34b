SELECT query_id, event_id, session_id, user_id, query_text, submitted_at, received_at,
       count(DISTINCT event_id) OVER (PARTITION BY query_id) AS versions
FROM query_feed
WHERE query_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY received_at DESC, event_id DESC) = 1
