WITH ranges (label, from_ms, below_ms) AS (
    VALUES ('Under 5s', -1e10, 5000), ('5-30s', 5000, 30000), ('30s-2min', 30000, 120000),
           ('2-10min', 120000, 600000), ('Over 10min', 600000, 1e10)
)
SELECT coalesce(label, 'No return') AS bucket, count(DISTINCT click_id) AS clicks
FROM click_events LEFT JOIN ranges ON dwell_time_ms >= from_ms AND dwell_time_ms < below_ms
GROUP BY ALL
