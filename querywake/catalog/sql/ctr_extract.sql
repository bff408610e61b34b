SELECT submitted_at, result_count, query_text_normalized, query_id FROM queries WHERE result_count > 0
