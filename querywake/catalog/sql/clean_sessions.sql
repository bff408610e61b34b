WITH standardized AS (
    SELECT * REPLACE (
        nullif(lower(trim(platform, ' ')), '') AS platform,
        nullif(lower(trim(session_source, ' ')), '') AS session_source
    )
    FROM sessions
)
SELECT session_id, user_id, platform, session_source,
       CASE
           WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
           WHEN ended_at < started_at THEN 'ends_before_start'
           WHEN platform NOT IN ('web', 'ios', 'android') THEN 'bad_platform'
           WHEN session_source NOT IN ('organic', 'direct', 'referral') THEN 'bad_source'
           ELSE 'valid'
       END AS status
FROM standardized
