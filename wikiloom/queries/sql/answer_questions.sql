SELECT question_id, chunk_ids, truncated, answer FROM ({{stored_index_answers}})
