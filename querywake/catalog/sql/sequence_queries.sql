WITH standing AS (
    SELECT *
    FROM query_feed
    WHERE query_id IS NOT NULL AND session_id IS NOT NULL AND submitted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY received_at DESC, event_id DESC) = 1
)
SELECT query_id, session_id, submitted_at,
       (row_number() OVER in_session)::INT AS query_position,
       lag(query_id) OVER in_session AS previous_query_id
FROM standing
WINDOW in_session AS (PARTITION BY session_id ORDER BY submitted_at, query_id)
