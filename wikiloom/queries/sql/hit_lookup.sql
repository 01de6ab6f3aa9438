SELECT DISTINCT ask_id, hit_rank, chunk_id, document_id, space_key, wiki_chunks.title, chunk_text
FROM ask_hits JOIN wiki_chunks USING (chunk_id) LEFT JOIN stored_pages ON id = document_id
