WITH impressions AS (
    SELECT
        floor(relevance_score * 10)::DOUBLE / 10 AS score_from,
        rank,
        (SELECT count(DISTINCT click_id) FROM click_events c WHERE c.result_id = r.result_id) AS clicks
    FROM search_results r
)
SELECT
    score_from,
    count(*) AS impressions,
    sum(clicks)::BIGINT AS total_clicks,
    fsum(rank_rate) AS expected_clicks,
    total_clicks / nullif(expected_clicks, 0) AS click_lift,
    avg(rank) AS avg_rank
FROM (SELECT *, avg(clicks) OVER (PARTITION BY rank) AS rank_rate FROM impressions)
GROUP BY score_from
