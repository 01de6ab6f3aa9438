row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, chunk_id)
