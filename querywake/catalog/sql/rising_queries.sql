WITH weekly AS (
    SELECT date_trunc('week', submitted_at)::DATE AS week_start, query_text_normalized, count(*) AS search_volume
    FROM queries
    GROUP BY ALL
),
compared AS (
    SELECT this.*, coalesce(earlier.search_volume, 0) AS previous_volume
    FROM weekly this
    LEFT JOIN weekly earlier
        ON earlier.query_text_normalized = this.query_text_normalized AND earlier.week_start = this.week_start - 7
),
gains AS (SELECT *, search_volume - previous_volume AS growth FROM compared WHERE search_volume > previous_volume)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, query_text_normalized))::INT AS place,
       query_text_normalized, search_volume, previous_volume, growth
FROM gains
QUALIFY place <= 25
