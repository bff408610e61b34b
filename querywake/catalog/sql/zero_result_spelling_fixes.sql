-- Two texts are one edit apart if deleting a character from one, or the same position from both, makes them equal.
WITH texts AS (
    SELECT query_text_normalized AS text,
           count(*) FILTER (result_count = 0) AS failed,
           count(*) FILTER (query_id IN (SELECT query_id FROM click_events)) AS clicked
    FROM queries
    WHERE query_text_normalized <> ''
    GROUP BY ALL
),
variants AS (
    SELECT *, md5(if(deleted = 0, text, left(text, deleted - 1) || substr(text, deleted + 1))) AS variant
    FROM (SELECT *, unnest(range(length(text) + 1)) AS deleted FROM texts WHERE failed > 0 OR clicked >= 2)
),
pairs AS (
    SELECT DISTINCT typed.text AS failed_text, typed.failed, meant.text AS suggestion, meant.clicked
    FROM variants typed JOIN variants meant USING (variant)
    WHERE typed.failed > 0 AND meant.clicked >= 2 AND typed.text <> meant.text
      AND (typed.deleted = meant.deleted OR typed.deleted = 0 OR meant.deleted = 0)
)
SELECT failed_text,
       failed AS failed_queries,
       suggestion,
       clicked AS suggestion_clicked_queries,
       count(*) OVER (PARTITION BY failed_text) AS candidates
FROM pairs
QUALIFY row_number() OVER (PARTITION BY failed_text ORDER BY clicked DESC, suggestion) = 1
