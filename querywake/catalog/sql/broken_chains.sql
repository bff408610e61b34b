WITH RECURSIVE ancestry (query_id, ancestor) AS (
    SELECT query_id, parent_query_id FROM queries WHERE parent_query_id IS NOT NULL
    UNION
    SELECT ancestry.query_id, q.parent_query_id
    FROM ancestry JOIN queries q ON q.query_id = ancestry.ancestor
    WHERE q.parent_query_id IS NOT NULL
),
orphans AS (SELECT query_id FROM queries WHERE parent_query_id NOT IN (SELECT query_id FROM queries)),
on_cycle AS (SELECT query_id FROM ancestry WHERE query_id = ancestor)
SELECT query_id, 'orphan' AS cause, query_id AS anchor_query_id FROM orphans
UNION ALL
SELECT query_id, 'below_orphan', ancestor FROM ancestry WHERE ancestor IN (SELECT query_id FROM orphans)
UNION ALL
SELECT query_id, if(bool_or(query_id = ancestor), 'cycle', 'below_cycle'), min(ancestor)
FROM ancestry
WHERE ancestor IN (SELECT query_id FROM on_cycle)
GROUP BY query_id
