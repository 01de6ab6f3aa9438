WITH {{merged_tables}},
listed AS (SELECT {{json_text: page -> '$.id'}} AS id FROM ({{with_page: ({{crawled_items}})}})),
safe AS (SELECT space_key FROM ({{audit}}) WHERE outcome = 'complete'
  AND unread_offsets = 0 AND short_responses = 0),
vanished AS (SELECT id FROM merged_pages SEMI JOIN safe USING (space_key) ANTI JOIN listed USING (id)),
pages AS (SELECT * FROM merged_pages ANTI JOIN vanished USING (id)),
unchanged AS (
    SELECT id, pages.space_key
    FROM pages JOIN stored_pages AS stored USING (id) JOIN wiki_chunks ON document_id = id
    WHERE pages.title IS NOT DISTINCT FROM stored.title AND pages.content = stored.content
    GROUP BY ALL
    HAVING count(*) FILTER (pages.updated > built_at) = 0
), chunks AS (
    SELECT space_key, false AS rebuilt, status <> 'ready' AS encoded
    FROM ({{chunk_status}}) JOIN unchanged ON id = document_id
    UNION ALL
    SELECT space_key, true, true
    FROM ({{windows: (SELECT space_key, content FROM pages WHERE id NOT IN (SELECT id FROM unchanged))}})
)
SELECT space_key, count(*) AS chunks,
    count(*) FILTER (rebuilt) AS rebuilt_chunks, count(*) FILTER (encoded) AS encoded_chunks
FROM chunks
GROUP BY space_key
