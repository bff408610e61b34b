WITH ranks AS (
    SELECT query_category,
           rank - 1.0::DOUBLE AS x,
           count(DISTINCT click_id) AS w,
           ln(nullif(count(DISTINCT click_id), 0) / count(DISTINCT r.result_id)) AS y
    FROM search_results r JOIN queries USING (query_id) LEFT JOIN click_events c ON c.result_id = r.result_id
    GROUP BY ALL
),
sums AS (
    SELECT query_category, count(y)::INT AS ranks_used,
           sum(w) AS w, sum(w * x) AS wx, sum(w * y) AS wy, sum(w * x * x) AS wxx, sum(w * x * y) AS wxy
    FROM ranks
    GROUP BY ALL
),
fitted AS (SELECT *, if(ranks_used >= 2, (w * wxy - wx * wy) / (w * wxx - wx * wx), NULL) AS slope FROM sums)
SELECT query_category, ranks_used, exp((wy - slope * wx) / w) AS base, if(abs(slope) < 1e-9, 0, -slope) AS decay
FROM fitted
