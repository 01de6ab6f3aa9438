SELECT question_id, {{rank}} AS rank, * EXCLUDE (question_id) FROM _INPUT_ QUALIFY rank <= 5
