SELECT submitted_at, session_id, user_id FROM queries WHERE result_count = 0
