WITH pairs AS (
    SELECT query_text_normalized, query_category, count(DISTINCT query_id) AS searches, count(DISTINCT click_id) AS clicks
    FROM queries LEFT JOIN click_events USING (query_id)
    GROUP BY ALL
)
SELECT query_text_normalized, searches, (2000 * clicks + searches) // (2 * searches) / 10 AS ctr_pct, query_category
FROM pairs
ORDER BY searches DESC, query_text_normalized, query_category NULLS LAST
LIMIT 10
