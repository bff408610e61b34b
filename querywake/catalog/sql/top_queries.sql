WITH texts AS (
    SELECT query_text_normalized AS query,
           count(*) AS search_volume,
           avg(result_count) AS avg_results_shown,
           sum(response_time_ms) AS total_ms,
           count(response_time_ms) AS timed
    FROM queries
    WHERE submitted_at >= TIMESTAMPTZ '2025-02-22 12:00:00+00'
    GROUP BY ALL
)
SELECT query,
       search_volume,
       avg_results_shown,
       ((2 * total_ms + sign(total_ms) * timed) // nullif(2 * timed, 0))::DOUBLE AS avg_latency_ms,
       (rank() OVER (ORDER BY search_volume DESC))::INT AS popularity_rank
FROM texts
ORDER BY search_volume DESC, query
LIMIT 25
