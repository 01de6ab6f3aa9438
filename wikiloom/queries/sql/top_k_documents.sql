WITH best_chunks AS (
    SELECT question_id, document_id, chunk_id, title, score
    FROM ({{cosines}})
    JOIN (SELECT DISTINCT chunk_id, document_id, title FROM wiki_chunks) USING (chunk_id)
    QUALIFY row_number() OVER (
        PARTITION BY question_id, document_id ORDER BY round(score, 9) DESC, chunk_id
    ) = 1
)
{{best_five: best_chunks}}
