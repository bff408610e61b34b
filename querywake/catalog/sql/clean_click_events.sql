SELECT click_id,
       count(*) AS copies,
       CASE
           WHEN q.query_id IS NULL THEN 'unknown_query'
           WHEN r.result_id IS NULL THEN 'unknown_result'
           WHEN r.query_id <> c.query_id THEN 'wrong_result'
           WHEN q.user_id <> c.user_id THEN 'wrong_user'
           WHEN clicked_at < submitted_at THEN 'before_query'
           WHEN dwell_time_ms < 0 THEN 'negative_dwell'
           ELSE 'valid'
       END AS status
FROM click_events c
LEFT JOIN queries q ON q.query_id = c.query_id
LEFT JOIN search_results r ON r.result_id = c.result_id
GROUP BY ALL
