WITH candidates AS (
    SELECT question_id, chunk_id, document_id, score
    FROM ({{cosines}})
    JOIN questions AS q USING (question_id)
    JOIN (SELECT DISTINCT chunk_id, document_id FROM wiki_chunks) USING (chunk_id)
    JOIN stored_pages AS page ON page.id = document_id
    WHERE (q.space_key IS NULL OR q.space_key = page.space_key)
        AND (label_name IS NULL OR list_contains(labels, label_name))
)
{{best_five: candidates}}
