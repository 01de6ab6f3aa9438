SELECT question_id, sources, top_score, answer FROM ({{stored_index_answers}})
