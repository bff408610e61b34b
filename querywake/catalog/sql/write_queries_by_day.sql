SELECT submitted_at::DATE AS query_date,
       count(*) AS row_count,
       count(DISTINCT query_text_normalized) AS distinct_texts,
       min(query_text_normalized) AS first_text,
       max(query_text_normalized) AS last_text,
       min(submitted_at) AS first_at,
       max(submitted_at) AS last_at
FROM queries
GROUP BY ALL
