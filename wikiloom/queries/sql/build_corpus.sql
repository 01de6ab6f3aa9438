WITH {{merged_tables}},
edge_counts AS (SELECT page_id AS id, count(*) AS edges FROM merged_edges GROUP BY page_id),
chunk_counts AS (
    SELECT document_id AS id, count(*) AS chunks, sum(word_count) AS chunk_words
    FROM ({{chunks_of: merged_pages}})
    GROUP BY document_id
)
SELECT space_key, count(*) AS documents,
    count(*) FILTER (action <> 'kept') AS loaded,
    coalesce(sum(edges), 0)::BIGINT AS edges,
    sum(len({{words: content}}))::BIGINT AS words,
    coalesce(sum(chunks), 0)::BIGINT AS chunks,
    coalesce(sum(chunk_words), 0)::BIGINT AS chunk_words,
    count(*) - count(title) AS null_titles,
    count(*) FILTER (parent_id NOT IN (SELECT id FROM merged_pages)) AS dangling_parents
FROM merged_pages LEFT JOIN edge_counts USING (id) LEFT JOIN chunk_counts USING (id)
GROUP BY space_key
