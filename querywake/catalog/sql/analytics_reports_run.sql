WITH RECURSIVE rooted (query_id) AS (
    SELECT query_id FROM queries WHERE parent_query_id IS NULL
    UNION ALL
    SELECT child.query_id FROM rooted JOIN queries child ON child.parent_query_id = rooted.query_id
),
repeated_texts AS (SELECT 1 FROM queries WHERE result_count > 0 GROUP BY query_text_normalized HAVING count(*) >= 2),
session_sizes AS (SELECT count(query_id) AS size FROM sessions LEFT JOIN queries USING (session_id) GROUP BY session_id),
cohort_weeks AS (
    SELECT DISTINCT date_trunc('week', first_seen_at), date_trunc('week', submitted_at)
    FROM users u LEFT JOIN queries q ON q.user_id = u.user_id AND submitted_at >= date_trunc('week', first_seen_at)
),
dwell_buckets AS (
    SELECT DISTINCT dwell_time_ms < 5000, dwell_time_ms < 30000, dwell_time_ms < 120000, dwell_time_ms < 600000
    FROM click_events
)
SELECT 'ctr_by_query' AS report, count(*) AS row_count FROM repeated_texts
UNION ALL SELECT 'zero_result_daily', count(DISTINCT submitted_at::DATE) FROM queries
UNION ALL SELECT 'reformulation_chains', count(*) FROM rooted
UNION ALL SELECT 'session_funnel', count(DISTINCT size) FROM session_sizes
UNION ALL SELECT 'position_bias', count(DISTINCT rank) FROM search_results
UNION ALL SELECT 'cohort_retention', count(*) FROM cohort_weeks
UNION ALL SELECT 'dwell_distribution', count(*) FROM dwell_buckets
UNION ALL SELECT 'top_queries', least(count(DISTINCT query_text_normalized), 25)
          FROM queries WHERE submitted_at >= TIMESTAMPTZ '2025-02-22 12:00:00+00'
