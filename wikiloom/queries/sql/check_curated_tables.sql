WITH counts(table_name, column_name, check_name, failures) AS (
    SELECT 'stored_pages', 'title', 'not_null', count(*) - count(title) FROM stored_pages
    UNION ALL
    SELECT 'stored_pages', 'updated', 'not_null', count(*) - count(updated) FROM stored_pages
    UNION ALL
    SELECT 'wiki_chunks', 'title', 'not_null', count(*) - count(title) FROM wiki_chunks
    UNION ALL
    SELECT 'wiki_chunks', 'chunk_text', 'not_null', count(*) - count(chunk_text) FROM wiki_chunks
    UNION ALL
    SELECT 'chunk_embeddings', 'chunk_id', 'not_null', count(*) - count(chunk_id)
    FROM chunk_embeddings
    UNION ALL
    SELECT 'chunk_embeddings', 'embedding', 'not_null', count(*) - count(embedding)
    FROM chunk_embeddings
    UNION ALL
    SELECT 'stored_pages', 'id', 'unique', count(id)
    FROM (SELECT id FROM stored_pages GROUP BY id HAVING count(*) > 1)
    UNION ALL
    SELECT 'wiki_chunks', 'chunk_id', 'unique', count(chunk_id)
    FROM (SELECT chunk_id FROM wiki_chunks GROUP BY chunk_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'chunk_embeddings', 'chunk_id', 'unique', count(chunk_id)
    FROM (SELECT chunk_id FROM chunk_embeddings GROUP BY chunk_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stored_pages', 'space_key', 'accepted_values', count(DISTINCT space_key)
    FROM stored_pages ANTI JOIN wiki_spaces USING (space_key)
    UNION ALL
    SELECT 'stored_pages', 'parent_id', 'relationships', count(parent_id)
    FROM stored_pages WHERE parent_id NOT IN (SELECT id FROM stored_pages)
    UNION ALL
    SELECT 'stored_hierarchy', 'page_id', 'relationships', count(page_id)
    FROM stored_hierarchy WHERE page_id NOT IN (SELECT id FROM stored_pages)
    UNION ALL
    SELECT 'stored_hierarchy', 'ancestor_id', 'relationships', count(ancestor_id)
    FROM stored_hierarchy WHERE ancestor_id NOT IN (SELECT id FROM stored_pages)
    UNION ALL
    SELECT 'wiki_chunks', 'document_id', 'relationships', count(document_id)
    FROM wiki_chunks WHERE document_id NOT IN (SELECT id FROM stored_pages)
    UNION ALL
    SELECT 'chunk_embeddings', 'chunk_id', 'relationships', count(chunk_id)
    FROM chunk_embeddings WHERE chunk_id NOT IN (SELECT chunk_id FROM wiki_chunks)
)
SELECT *, failures = 0 AS passed FROM counts
