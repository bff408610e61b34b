WITH pairs AS (
    SELECT query_text_normalized, query_category, count(DISTINCT query_id) AS searches, count(DISTINCT click_id) AS clicks
    FROM queries LEFT JOIN click_events USING (query_id)
    GROUP BY ALL
),
placed AS (
    SELECT *,
           (2000 * clicks + searches) // (2 * searches) / 10 AS ctr_pct,
           (row_number() OVER (ORDER BY searches DESC, query_text_normalized, query_category NULLS LAST))::INT AS row_no
    FROM pairs
)
SELECT row_no,
       query_text_normalized,
       searches,
       ctr_pct,
       row_no <= 3 AS is_top3,
       100 * searches / max(searches) OVER () AS volume_pct_of_max,
       CASE WHEN ctr_pct >= 70 THEN 'high' WHEN ctr_pct >= 50 THEN 'medium' ELSE 'low' END AS ctr_tier,
       CASE query_category WHEN 'navigational' THEN 'nav' WHEN 'transactional' THEN 'trans' ELSE 'info' END AS category_tag,
       coalesce(nullif(query_category, ''), '—') AS category_label
FROM placed
WHERE row_no <= 10
