WITH clicks AS (
    SELECT result_id,
           dwell_time_ms < 5000 AS bounced,
           EXISTS (
               SELECT 1
               FROM click_events later
               WHERE later.query_id = c.query_id AND later.result_id <> c.result_id AND later.clicked_at > c.clicked_at
           ) AS tried_another
    FROM (SELECT DISTINCT * FROM click_events) c
)
SELECT domain,
       count(*) AS total_clicks,
       count(*) FILTER (bounced) AS bounces,
       count(*) FILTER (bounced AND tried_another) AS pogo_clicks,
       pogo_clicks / total_clicks AS pogo_rate
FROM clicks JOIN search_results USING (result_id)
GROUP BY domain
