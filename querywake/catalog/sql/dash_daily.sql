SELECT submitted_at::DATE AS day,
       count(*) AS queries,
       (2000 * count(*) FILTER (result_count = 0) + count(*)) // (2 * count(*)) / 10 AS zero_pct
FROM queries
WHERE submitted_at >= TIMESTAMPTZ '2025-01-30 12:00:00+00'
GROUP BY ALL
