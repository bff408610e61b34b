SELECT device_type, count(*) AS queries FROM queries JOIN users USING (user_id) GROUP BY ALL
