WITH ranks AS (
    SELECT rank AS result_position,
           count(DISTINCT result_id) AS times_shown,
           count(click_id) AS total_clicks,
           sum(dwell_time_ms) AS dwell_ms,
           count(dwell_time_ms) AS timed
    FROM search_results LEFT JOIN (SELECT DISTINCT * FROM click_events) USING (result_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (dwell_ms, timed),
       (20000 * total_clicks + times_shown) // (2 * times_shown) / 100 AS ctr_pct,
       (dwell_ms + sign(dwell_ms) * 50 * timed) // nullif(100 * timed, 0) / 10 AS avg_dwell_secs
FROM ranks
