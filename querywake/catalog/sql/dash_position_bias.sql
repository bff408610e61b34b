WITH ranks AS (
    SELECT rank AS position, count(DISTINCT result_id) AS shown, count(DISTINCT click_id) AS clicks
    FROM search_results LEFT JOIN click_events USING (result_id)
    GROUP BY ALL
)
SELECT *, (2000 * clicks + shown) // (2 * shown) / 10 AS ctr_pct FROM ranks
