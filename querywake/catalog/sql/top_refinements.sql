WITH pairs AS (
    SELECT parent.query_text_normalized AS from_text,
           child.query_text_normalized AS to_text,
           count(*) AS refinements,
           count(*) FILTER (child.query_id IN (SELECT query_id FROM click_events)) AS clicked_refinements
    FROM queries child JOIN queries parent ON parent.query_id = child.parent_query_id
    WHERE child.query_text_normalized <> parent.query_text_normalized
    GROUP BY ALL
)
SELECT from_text,
       (row_number() OVER (PARTITION BY from_text ORDER BY refinements DESC, to_text))::INT AS place,
       to_text,
       refinements,
       clicked_refinements,
       refinements / sum(refinements) OVER (PARTITION BY from_text) AS share
FROM pairs
QUALIFY place <= 5
