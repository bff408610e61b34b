SELECT q.query_id,
       submitted_at,
       count(DISTINCT click_id) AS click_count,
       min(clicked_at) AS first_click_at,
       (result_count > 0 AND count(click_id) = 0) IS TRUE AS is_abandoned
FROM queries q
LEFT JOIN click_events c
    ON c.query_id = q.query_id AND clicked_at BETWEEN submitted_at AND submitted_at + INTERVAL 30 MINUTE
GROUP BY q.query_id, submitted_at, result_count
