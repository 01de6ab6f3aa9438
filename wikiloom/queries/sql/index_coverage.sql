SELECT space_key, count(DISTINCT id) AS pages,
    count(*) FILTER (chunk_id IS NULL) AS unchunked_pages,
    count(chunk_id) AS chunks,
    count(*) FILTER (status = 'missing') AS missing,
    count(*) FILTER (status = 'faulty') AS faulty,
    count(*) FILTER (status = 'outdated') AS outdated,
    count(*) FILTER (status = 'ready') AS ready,
    count(DISTINCT id) FILTER (status IN ('outdated', 'ready')) / count(DISTINCT id) AS searchable_share
FROM stored_pages LEFT JOIN ({{chunk_status}}) ON document_id = id
GROUP BY space_key
