SELECT 'stg_wiki' AS schema_name, 'stg_pages' AS relation_name, 'view' AS kind,
    count(*) AS row_count, count(DISTINCT id) AS page_count
FROM stored_pages
UNION ALL
SELECT 'stg_wiki', 'stg_hierarchy', 'view', count(*), count(DISTINCT page_id) FROM stored_hierarchy
UNION ALL
SELECT 'int_wiki', 'int_documents', 'view', count(*), count(DISTINCT id) FROM stored_pages
UNION ALL
SELECT 'analytics', 'dim_documents', 'table', count(*), count(DISTINCT id) FROM stored_pages
UNION ALL
SELECT 'analytics', 'fct_chunks', 'table', count(*), count(DISTINCT document_id)
FROM ({{chunks_of: stored_pages}})
