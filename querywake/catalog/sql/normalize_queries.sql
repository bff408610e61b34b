SELECT DISTINCT event_id, query_text,
           -- lower() alone knows neither the dotted capital I nor the final sigma.
           regexp_replace(
               lower(regexp_replace(replace(query_text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
               '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
           ) AS query_text_normalized
FROM query_feed
