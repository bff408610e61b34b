WITH clicks AS (SELECT DISTINCT * FROM click_events),
ranges (label, from_ms, below_ms) AS (
    VALUES ('<5s (bounce)', -1e10, 5000), ('5–30s', 5000, 30000), ('30s–2min', 30000, 120000),
           ('2–10min', 120000, 600000), ('>10min (deep read)', 600000, 1e10)
),
buckets AS (
    SELECT coalesce(label, 'no_return') AS dwell_bucket, count(*) AS click_count
    FROM clicks LEFT JOIN ranges ON dwell_time_ms >= from_ms AND dwell_time_ms < below_ms
    GROUP BY ALL
)
SELECT dwell_bucket, click_count, (20000 * click_count + total) // (2 * total) / 100 AS pct_of_clicks
FROM (SELECT *, (SELECT count(*) FROM clicks) AS total FROM buckets)
