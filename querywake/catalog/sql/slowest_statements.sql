WITH exact AS (
    SELECT *, trunc(total_exec_time::VARCHAR::DECIMAL(34, 18) * 1000)::HUGEINT AS micros FROM statement_stats
)
SELECT statement_id,
       query[:80] AS query_snippet,
       calls,
       (micros + sign(micros) * 5 * calls::HUGEINT) // nullif(10 * calls::HUGEINT, 0) / 100 AS avg_ms,
       ((micros + sign(micros) * 500) // 1000)::DOUBLE AS total_ms,
       rows
FROM exact
ORDER BY total_exec_time DESC, statement_id
LIMIT 10
