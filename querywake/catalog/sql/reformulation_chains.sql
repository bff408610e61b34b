WITH RECURSIVE paths (query_id, ids) AS (
    SELECT query_id, [query_id] FROM queries WHERE parent_query_id IS NULL
    UNION ALL
    SELECT child.query_id, list_append(ids, child.query_id)
    FROM paths JOIN queries child ON child.parent_query_id = paths.query_id
)
SELECT session_id, len(ids)::INT AS depth, query_id, query_text, submitted_at,
       array_to_string(ids, ',') AS reformulation_path
FROM paths JOIN queries USING (query_id)
