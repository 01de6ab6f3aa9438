WITH plain AS (SELECT doc_id::VARCHAR AS id, source AS title, text AS content FROM documents),
chunks AS MATERIALIZED ({{chunks_of: plain}}),
asked AS (SELECT item_id AS question_id, text AS question FROM benchmark),
hits AS ({{encoded_hits}})
SELECT question_id, chunk_ids, top_score, context FROM ({{answers}})
