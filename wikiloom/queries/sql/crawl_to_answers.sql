WITH {{crawl_tables}},
chunks AS MATERIALIZED ({{chunks_of: loaded_pages}}),
asked AS (SELECT question_id, question FROM questions),
hits AS ({{encoded_hits}})
SELECT question_id, chunk_ids, top_score, answer FROM ({{answers}})
