WITH ranks AS (
    SELECT rank AS result_position,
           count(DISTINCT result_id) AS times_shown,
           count(DISTINCT click_id) AS total_clicks,
           0.42 * exp(-0.4 * (rank - 1)) AS expected_ctr
    FROM search_results LEFT JOIN click_events USING (result_id)
    GROUP BY rank
)
SELECT *, expected_ctr * times_shown AS expected_clicks, total_clicks / nullif(expected_clicks, 0) AS click_lift
FROM ranks
