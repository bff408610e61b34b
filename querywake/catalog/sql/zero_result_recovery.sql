WITH judged AS (
    SELECT query_text_normalized,
           user_id,
           result_count = 0 AS failed,
           EXISTS (
               SELECT 1 FROM queries child WHERE child.parent_query_id = q.query_id AND child.query_id <> q.query_id
           ) AS has_child,
           EXISTS (
               SELECT 1
               FROM queries later JOIN click_events USING (query_id)
               WHERE later.session_id = q.session_id AND later.submitted_at > q.submitted_at
           ) AS has_later_click
    FROM queries q
),
texts AS (
    SELECT query_text_normalized,
           count(*) AS total_queries,
           count(*) FILTER (failed) AS failed_queries,
           count(DISTINCT user_id) FILTER (failed) AS affected_users,
           count(*) FILTER (failed AND has_child) AS reformulated,
           count(*) FILTER (failed AND has_later_click) AS recovered
    FROM judged
    GROUP BY ALL
)
SELECT *, recovered / failed_queries AS recovery_rate FROM texts WHERE failed_queries > 0
