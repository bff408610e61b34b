WITH trending AS (
    SELECT refresh_date,
           -- lower() alone knows neither the dotted capital I nor the final sigma.
           regexp_replace(
               lower(regexp_replace(replace(term, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
               '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
           ) AS term_normalized,
           count(DISTINCT market_id) AS markets,
           min(rank) AS best_rank
    FROM top_terms
    GROUP BY ALL
)
SELECT trending.*, count(query_id) AS searches, count(*) FILTER (result_count = 0) AS zero_result_searches
FROM trending
LEFT JOIN queries
    ON query_text_normalized = term_normalized AND submitted_at::DATE BETWEEN refresh_date AND refresh_date + 6
WHERE term_normalized <> ''
GROUP BY ALL
