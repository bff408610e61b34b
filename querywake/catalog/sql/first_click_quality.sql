WITH first_click AS (
    SELECT q.query_id, r.rank, (epoch_us(c.clicked_at) - epoch_us(q.submitted_at)) / 1e6 AS seconds
    FROM queries q
    JOIN click_events c ON c.query_id = q.query_id AND c.clicked_at >= q.submitted_at
    JOIN search_results r ON r.result_id = c.result_id AND r.query_id = q.query_id AND r.rank >= 1
    QUALIFY row_number() OVER (PARTITION BY q.query_id ORDER BY c.clicked_at, c.click_id) = 1
)
SELECT submitted_at::DATE AS query_date,
       count(*) AS total_queries,
       count(rank) AS clicked_queries,
       avg(coalesce(1 / rank, 0)) AS mean_reciprocal_rank,
       median(seconds) AS median_secs_to_click
FROM queries LEFT JOIN first_click USING (query_id)
WHERE result_count > 0
GROUP BY ALL
