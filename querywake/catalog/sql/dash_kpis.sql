WITH searches AS (
    SELECT query_id, result_count, count(DISTINCT click_id) AS clicks, greatest(count(DISTINCT click_id), 1) AS weight
    FROM queries LEFT JOIN click_events USING (query_id)
    GROUP BY ALL
),
totals AS (
    SELECT count(*) AS searches,
           sum(clicks) AS clicks,
           sum(weight) AS weight,
           sum(if(result_count = 0, weight, 0)) AS failed_weight,
           sum(weight) FILTER (result_count > 0) AS answered_weight,
           count(*) FILTER (result_count > 0 AND clicks = 0) AS abandoned
    FROM searches
)
SELECT coalesce(weight, 0)::BIGINT AS total_queries,
       (2000 * clicks + searches) // nullif(2 * searches, 0) / 10 AS overall_ctr,
       (2000 * failed_weight + weight) // (2 * weight) / 10 AS zero_result_rate,
       (2000 * abandoned + answered_weight) // (2 * answered_weight) / 10 AS abandonment_rate
FROM totals
