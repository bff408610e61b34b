WITH shown AS (
    SELECT result_id, domain, rank, count(DISTINCT click_id) AS clicks
    FROM search_results LEFT JOIN click_events USING (result_id)
    GROUP BY ALL
)
SELECT domain,
       count(*) AS impressions,
       sum(clicks)::BIGINT AS total_clicks,
       sum(rank_rate) AS expected_clicks,
       sum(clicks) / nullif(sum(rank_rate), 0) AS click_lift,
       avg(rank) AS avg_rank
FROM (SELECT *, avg(clicks) OVER (PARTITION BY rank) AS rank_rate FROM shown)
GROUP BY domain
