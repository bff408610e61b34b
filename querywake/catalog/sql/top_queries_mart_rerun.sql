WITH counted AS (
    SELECT *, unnest(if(received_at < TIMESTAMPTZ '2025-02-09 00:00:00+00', [1, 2], [2])) AS run
    FROM queries SEMI JOIN sessions USING (session_id) SEMI JOIN users USING (user_id)
    WHERE submitted_at::DATE >= DATE '2025-02-01'
),
texts AS (
    SELECT run, query_text_normalized, count(*) AS search_volume, count(DISTINCT user_id) AS unique_users
    FROM counted
    GROUP BY ALL
),
taken AS (
    SELECT *, (rank() OVER (PARTITION BY run ORDER BY search_volume DESC))::INT AS rank
    FROM texts
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY search_volume DESC, query_text_normalized) <= 1000
)
SELECT query_text_normalized, DATE '2025-02-01' AS window_start, search_volume, unique_users, rank, run = 1 AS is_stale
FROM taken
QUALIFY run = max(run) OVER (PARTITION BY query_text_normalized)
