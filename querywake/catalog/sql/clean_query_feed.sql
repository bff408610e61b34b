WITH judged AS (
    SELECT DISTINCT *,
           CASE
               WHEN query_id IS NULL OR session_id IS NULL OR user_id IS NULL THEN 'missing_id'
               WHEN submitted_at IS NULL THEN 'missing_time'
               WHEN regexp_full_match(coalesce(query_text, ''), '[\t-\r\x1c-\x1f\x85\pZ]*') THEN 'missing_text'
               WHEN NOT regexp_full_match(result_count, ' *[0-9]{1,9} *')
                 OR NOT regexp_full_match(response_time_ms, ' *[0-9]{1,9} *') THEN 'bad_number'
           END AS fault
    FROM query_feed
)
SELECT event_id,
       query_id,
       coalesce(fault, if(row_number() OVER newest_first = 1, 'valid', 'superseded')) AS status,
       try_cast(regexp_extract(result_count, '^ *([0-9]{1,9}) *$', 1) AS INT) AS result_count,
       try_cast(regexp_extract(response_time_ms, '^ *([0-9]{1,9}) *$', 1) AS INT) AS response_time_ms
FROM judged
WINDOW newest_first AS (PARTITION BY query_id, fault ORDER BY received_at DESC, event_id DESC)
