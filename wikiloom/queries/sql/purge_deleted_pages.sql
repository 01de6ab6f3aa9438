WITH vanished AS ({{deleted_pages}}),
owners AS (SELECT DISTINCT chunk_id, document_id FROM wiki_chunks)
SELECT id, space_key,
    (SELECT count(*) FROM stored_hierarchy WHERE page_id = id) AS own_edges,
    (SELECT count(*) FROM stored_hierarchy WHERE ancestor_id = id) AS descendant_edges,
    (SELECT count(*) FROM owners WHERE document_id = id) AS chunks,
    (SELECT count(*) FROM owners JOIN chunk_embeddings USING (chunk_id) WHERE document_id = id) AS vectors
FROM vanished
