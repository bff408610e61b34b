WITH RECURSIVE links AS (
    SELECT q.query_text_normalized AS text, r.url
    FROM click_events c
    JOIN queries q ON q.query_id = c.query_id
    JOIN search_results r ON r.result_id = c.result_id
    GROUP BY 1, 2
    HAVING count(DISTINCT c.click_id) >= 2
),
neighbours AS (SELECT DISTINCT a.text, b.text AS other FROM links a JOIN links b USING (url)),
reachable (text, other) AS (
    SELECT text, other FROM neighbours
    UNION
    SELECT reachable.text, neighbours.other FROM reachable JOIN neighbours ON neighbours.text = reachable.other
)
SELECT text AS query_text_normalized,
       (SELECT count(*) FROM links WHERE links.text = reachable.text) AS linked_urls,
       min(other) AS cluster_text,
       count(*) AS cluster_size
FROM reachable
GROUP BY text
