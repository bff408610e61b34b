WITH cells AS (
    SELECT query_category,
           result_type,
           rank AS result_position,
           count(DISTINCT r.result_id) AS times_shown,
           count(DISTINCT click_id) AS total_clicks,
           count(DISTINCT c.result_id) AS clicked_results
    FROM search_results r JOIN queries USING (query_id) LEFT JOIN click_events c ON c.result_id = r.result_id
    GROUP BY ALL
)
SELECT *, (20000 * total_clicks + times_shown) // (2 * times_shown) / 100 AS ctr_pct FROM cells
