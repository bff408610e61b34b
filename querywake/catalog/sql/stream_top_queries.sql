WITH counts AS (
    SELECT submitted_at::DATE AS query_date, query_text_normalized, count(*) AS search_volume FROM queries GROUP BY ALL
)
SELECT query_date,
       (row_number() OVER (PARTITION BY query_date ORDER BY search_volume DESC, query_text_normalized))::INT AS place,
       query_text_normalized,
       search_volume
FROM counts
QUALIFY place <= 10
