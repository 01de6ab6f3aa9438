WITH members AS (
    SELECT id AS top_id, id FROM stored_pages
    UNION
    SELECT ancestor_id, page_id FROM stored_hierarchy WHERE ancestor_id IN (SELECT id FROM stored_pages)
)
SELECT top_id AS id, count(DISTINCT members.id) AS pages,
    (SELECT count(*) FROM stored_pages AS child WHERE child.parent_id = top_id AND child.id <> top_id)
        AS children,
    count(DISTINCT chunk_id) AS chunks, min(updated) AS first_updated, max(updated) AS last_updated
FROM members JOIN stored_pages USING (id) LEFT JOIN wiki_chunks ON document_id = members.id
GROUP BY top_id
