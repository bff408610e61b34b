WITH searches AS (
    SELECT
        user_id,
        date_trunc('hour', submitted_at) AS hour,
        count(*) OVER (PARTITION BY user_id, date_trunc('hour', submitted_at)) AS in_hour,
        query_id IN (SELECT query_id FROM click_events) AS clicked
    FROM queries
)
SELECT
    user_id,
    count(*) AS total_queries,
    count(DISTINCT hour) AS active_hours,
    max(in_hour) AS peak_hourly_queries,
    avg(clicked::INTEGER) AS ctr,
    (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS volume_rank
FROM searches
GROUP BY user_id
ORDER BY total_queries DESC, user_id
LIMIT 100
