WITH by_vector AS (
    SELECT question_id, chunk_id, {{rank}} AS vector_rank
    FROM ({{cosines}}) SEMI JOIN wiki_chunks USING (chunk_id)
    QUALIFY vector_rank <= 50
), by_keyword AS (
    SELECT question_id, chunk_id, {{rank}} AS keyword_rank FROM ({{bm25}}) QUALIFY keyword_rank <= 50
), fused AS (
    SELECT question_id, chunk_id,
        coalesce(1 / (60 + vector_rank), 0) + coalesce(1 / (60 + keyword_rank), 0) AS score,
        vector_rank, keyword_rank
    FROM by_vector FULL JOIN by_keyword USING (question_id, chunk_id)
)
{{best_five: fused}}
