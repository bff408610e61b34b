WITH days AS (
    SELECT term, day, avg(interest) AS interest,
           -- lower() alone knows neither the dotted capital I nor the final sigma.
           regexp_replace(
               lower(regexp_replace(replace(term, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
               '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
           ) AS text
    FROM term_interest
    WHERE interest IS NOT NULL
    GROUP BY term, day
),
series AS (
    SELECT term, day, interest, count(query_id) AS volume
    FROM days LEFT JOIN queries ON query_text_normalized = text AND submitted_at::DATE = day
    GROUP BY ALL
)
SELECT term,
       count(day) AS days_observed,
       coalesce(sum(volume), 0)::BIGINT AS searches,
       if(count(DISTINCT interest) > 1 AND count(DISTINCT volume) > 1, round(corr(interest, volume), 6) + 0, NULL)
           AS correlation
FROM (SELECT DISTINCT term FROM tracked_terms) LEFT JOIN series USING (term)
GROUP BY term
