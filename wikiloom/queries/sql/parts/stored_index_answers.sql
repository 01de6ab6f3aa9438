WITH asked AS (SELECT question_id, question FROM questions),
chunks AS (SELECT DISTINCT * FROM wiki_chunks),
hits AS ({{best_five: ({{cosines}})}})
SELECT * FROM ({{answers}})
