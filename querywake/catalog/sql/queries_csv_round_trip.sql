SELECT query_id, query_text, query_category, submitted_at, is_reformulation, result_count FROM queries
