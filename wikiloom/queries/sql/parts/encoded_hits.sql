WITH asked_vectors AS MATERIALIZED (
    SELECT question_id, ({{encoded: question}})::DOUBLE[] AS embedding FROM asked
), chunk_vectors AS MATERIALIZED (
    SELECT chunk_id, ({{encoded: {{titled_text}}}})::DOUBLE[] AS embedding FROM chunks
), pairs AS (
    SELECT question_id, chunk_id, list_cosine_similarity(q.embedding, v.embedding) AS score
    FROM (SELECT * FROM asked_vectors WHERE {{usable: embedding}}) AS q,
        (SELECT * FROM chunk_vectors WHERE {{usable: embedding}}) AS v
)
{{best_five: pairs}}
