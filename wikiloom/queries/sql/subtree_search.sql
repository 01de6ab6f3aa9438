WITH candidates AS (
    SELECT question_id, chunk_id, document_id, score
    FROM ({{cosines}})
    JOIN questions USING (question_id)
    JOIN (SELECT DISTINCT chunk_id, document_id FROM wiki_chunks) USING (chunk_id)
    WHERE root_page_id IS NULL OR root_page_id = document_id OR EXISTS (
        SELECT 1 FROM stored_hierarchy WHERE page_id = document_id AND ancestor_id = root_page_id
    )
)
{{best_five: candidates}}
