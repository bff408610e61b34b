WITH depths AS (SELECT max(query_position) AS depth FROM queries GROUP BY session_id)
SELECT depth, count(*) AS sessions FROM depths GROUP BY ALL
