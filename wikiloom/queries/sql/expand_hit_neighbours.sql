WITH chunks AS (SELECT DISTINCT * FROM wiki_chunks),
hits AS (
    SELECT DISTINCT ask_id, hit_rank, document_id, chunk_index
    FROM ask_hits JOIN chunks USING (chunk_id)
), selected AS (
    SELECT DISTINCT ask_id, chunks.*
    FROM hits JOIN chunks USING (document_id)
    WHERE abs(chunks.chunk_index - hits.chunk_index) <= 1
), runs AS (
    SELECT *,
        chunk_index - dense_rank() OVER (PARTITION BY ask_id, document_id ORDER BY chunk_index) AS run
    FROM selected
), passages AS (
    SELECT ask_id, document_id, min(chunk_index) AS first_index, max(chunk_index) AS last_index,
        string_agg(coalesce(chunk_text, ''), chr(10) ORDER BY chunk_index, chunk_id) AS passage
    FROM runs
    GROUP BY ask_id, document_id, run
)
SELECT ask_id, document_id, first_index, last_index,
    count(*) AS hits, min(hit_rank) AS best_rank, passage
FROM passages JOIN hits USING (ask_id, document_id)
WHERE chunk_index BETWEEN first_index AND last_index
GROUP BY ALL
