SELECT date_trunc('month', submitted_at)::DATE AS event_month,
       count(*) AS row_count,
       count(DISTINCT event_id) AS distinct_events,
       count(*) FILTER (date_trunc('month', received_at) > date_trunc('month', submitted_at)) AS late_rows
FROM query_feed
WHERE submitted_at IS NOT NULL
GROUP BY ALL
