WITH sizes AS (
    SELECT count(*) AS staged,
           count(DISTINCT submitted_at::DATE) AS days,
           least(count(DISTINCT query_text_normalized) FILTER (submitted_at::DATE >= DATE '2025-02-22'), 1000) AS texts
    FROM queries SEMI JOIN sessions USING (session_id) SEMI JOIN users USING (user_id)
)
SELECT unnest([1, 2, 3])::BIGINT AS run_id,
       'daily_search_summary' AS job_name,
       unnest(['failure', 'partial', 'success']) AS status,
       unnest([true, true, false]) AS has_error,
       unnest([0, staged, staged]) AS rows_processed,
       unnest([0, days, days]) AS summary_rows,
       unnest([0, 0, texts]) AS top_query_rows
FROM sizes
