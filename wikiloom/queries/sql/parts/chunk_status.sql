SELECT c.*, embedding,
    CASE WHEN vector_id IS NULL THEN 'missing' WHEN NOT {{usable: embedding}} THEN 'faulty'
        WHEN embedded_at < built_at THEN 'outdated' ELSE 'ready' END AS status
FROM (SELECT DISTINCT * FROM wiki_chunks) AS c LEFT JOIN ({{last_vectors}}) USING (chunk_id)
