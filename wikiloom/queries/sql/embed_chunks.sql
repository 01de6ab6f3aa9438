SELECT chunk_id, length(text) AS input_chars, {{encoded: text}} AS embedding
FROM (SELECT DISTINCT chunk_id, {{titled_text}} AS text FROM wiki_chunks)
