SELECT query_id, count(*) AS click_count, avg(dwell_time_ms) AS avg_dwell_ms, max(dwell_time_ms) AS max_dwell_ms
FROM (SELECT DISTINCT * FROM click_events)
GROUP BY ALL
