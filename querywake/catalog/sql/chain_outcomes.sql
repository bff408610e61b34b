WITH RECURSIVE members (root_query_id, query_id, depth) AS (
    SELECT query_id, query_id, 1 FROM queries WHERE parent_query_id IS NULL
    UNION ALL
    SELECT root_query_id, child.query_id, depth + 1
    FROM members JOIN queries child ON child.parent_query_id = members.query_id
)
SELECT root_query_id,
       first(query_text_normalized ORDER BY depth) AS root_text,
       count(*) AS chain_size,
       max(depth) AS max_depth,
       count(*) FILTER (result_count = 0) AS zero_result_queries,
       min(depth) FILTER (query_id IN (SELECT query_id FROM click_events)) AS first_click_depth,
       last(query_id ORDER BY depth, submitted_at, query_id) AS final_query_id,
       last(query_text_normalized ORDER BY depth, submitted_at, query_id) AS final_text
FROM members JOIN queries USING (query_id)
GROUP BY root_query_id
HAVING count(*) > 1
