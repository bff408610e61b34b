WITH standing AS (
    SELECT *
    FROM query_feed
    WHERE query_id IS NOT NULL AND session_id IS NOT NULL AND submitted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY received_at DESC, event_id DESC) = 1
),
ordered AS (
    SELECT query_id,
           session_id,
           lag(query_id) OVER (PARTITION BY session_id ORDER BY submitted_at, query_id) AS previous_id,
           -- lower() alone knows neither the dotted capital I nor the final sigma.
           regexp_replace(
               lower(regexp_replace(replace(query_text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
               '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
           ) AS text,
           CASE query_category
               WHEN 'informational' THEN ' (tutorial|guide|examples|2024|for beginners)$'
               WHEN 'navigational' THEN ' (login|app|download|free)$'
               WHEN 'transactional' THEN ' (price|buy|deals|review|vs)$'
               ELSE ' guide$'
           END AS ending
    FROM standing
)
SELECT query_id,
       session_id,
       (previous_id IS NOT NULL AND regexp_matches(text, ending)) IS TRUE AS is_reformulation,
       if(is_reformulation, previous_id, NULL) AS parent_query_id
FROM ordered
