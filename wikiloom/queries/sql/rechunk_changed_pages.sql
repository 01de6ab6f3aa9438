WITH judged AS (
    SELECT *, first_built IS NULL OR coalesce(updated > first_built, false) AS due
    FROM stored_pages LEFT JOIN (
        SELECT document_id AS id, min(built_at) AS first_built FROM wiki_chunks GROUP BY document_id
    ) USING (id)
)
SELECT document_id, chunk_id, chunk_index, title, chunk_text, 'rebuilt' AS action
FROM ({{chunks_of: (SELECT * FROM judged WHERE due)}})
UNION ALL
SELECT DISTINCT document_id, chunk_id, chunk_index, title, chunk_text, 'kept'
FROM wiki_chunks
WHERE document_id IN (SELECT id FROM judged WHERE NOT due)
