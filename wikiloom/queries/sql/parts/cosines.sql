SELECT question_id, chunk_id,
    list_cosine_similarity(q.embedding::DOUBLE[], v.embedding::DOUBLE[]) AS score
FROM (SELECT * FROM questions WHERE {{usable: embedding}}) AS q,
    (SELECT * FROM ({{last_vectors}}) WHERE {{usable: embedding}}) AS v
