SELECT ask_id, question, count(hit_rank) AS hit_count, {{context: hit_rank}} AS context
FROM (SELECT DISTINCT ask_id, question FROM ask_log)
LEFT JOIN (
    SELECT DISTINCT ask_id, hit_rank, title, chunk_text FROM ask_hits JOIN wiki_chunks USING (chunk_id)
) USING (ask_id)
GROUP BY ask_id, question
