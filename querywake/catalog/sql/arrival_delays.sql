WITH deliveries AS (
    SELECT 'queries' AS table_name, received_at::DATE AS received_date, submitted_at::DATE AS event_date FROM queries
    UNION ALL SELECT 'click_events', received_at::DATE, clicked_at::DATE FROM click_events
    UNION ALL SELECT 'query_feed', received_at::DATE, submitted_at::DATE FROM query_feed
)
SELECT
    table_name,
    received_date,
    count(*) AS row_count,
    count(*) FILTER (event_date < received_date) AS late_rows,
    count(*) FILTER (event_date > received_date) AS early_rows,
    count(DISTINCT event_date) AS event_dates,
    max(received_date - event_date)::INTEGER AS max_days_late
FROM deliveries
GROUP BY table_name, received_date
