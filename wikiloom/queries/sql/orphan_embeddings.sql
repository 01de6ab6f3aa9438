SELECT vector_id, chunk_id, embedded_at
FROM chunk_embeddings ANTI JOIN wiki_chunks USING (chunk_id)
WHERE chunk_id IS NOT NULL
