SELECT space_key,
    row_number() OVER (PARTITION BY space_key ORDER BY count(DISTINCT ask_id) DESC, id) AS rank,
    id AS page_id, title, count(DISTINCT ask_id) AS asks, count(*) AS hits,
    count(*) FILTER (hit_rank = 1) AS first_hits, avg(helpful::INT) AS helpful_share
FROM (
    SELECT DISTINCT ask_id, hit_rank, helpful, document_id AS id
    FROM ask_hits JOIN wiki_chunks USING (chunk_id)
) JOIN stored_pages USING (id)
GROUP BY space_key, id, title
QUALIFY rank <= 10
