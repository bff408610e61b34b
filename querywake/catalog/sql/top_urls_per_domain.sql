WITH pages AS (
    SELECT domain, url, count(DISTINCT result_id) AS impressions, count(DISTINCT click_id) AS total_clicks
    FROM search_results LEFT JOIN click_events USING (result_id)
    WHERE domain IS NOT NULL
    GROUP BY ALL
)
SELECT domain,
       (row_number() OVER (PARTITION BY domain ORDER BY total_clicks DESC, url))::INT AS place,
       url,
       impressions,
       total_clicks,
       total_clicks / sum(total_clicks) OVER (PARTITION BY domain) AS click_share
FROM pages
WHERE total_clicks > 0
QUALIFY place <= 3
