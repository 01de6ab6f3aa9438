WITH chunks AS (SELECT DISTINCT * FROM wiki_chunks), texts AS (
  SELECT question_id, NULL AS chunk_id, question AS text FROM questions
  UNION ALL SELECT NULL, chunk_id, {{titled_text}} FROM chunks
), hashed AS MATERIALIZED (
  SELECT *, list_transform({{words: lower(text)}}, lambda w: ('0x' || md5(w)[:8])::BIGINT) AS hashes
  FROM texts
), vectors AS MATERIALIZED (
  SELECT question_id, chunk_id, list_transform(range(128), lambda slot: coalesce(list_sum(
    list_transform(hashes, lambda h: CASE WHEN h % 128 = slot THEN 1 - 2 * (h // 128 % 2) END)
  ), 0)::DOUBLE) AS embedding
  FROM hashed
), directions AS (
  SELECT * FROM vectors WHERE list_dot_product(embedding, embedding) > 0
), new_scores AS (
  SELECT q.question_id, v.chunk_id, list_cosine_similarity(q.embedding, v.embedding) AS score
  FROM directions AS q, directions AS v WHERE q.question_id IS NOT NULL AND v.chunk_id IS NOT NULL
), new_ranks AS (
  SELECT question_id, chunk_id, document_id, {{rank}} AS rank
  FROM new_scores JOIN chunks USING (chunk_id)
), old_ranks AS (
  SELECT question_id, chunk_id, document_id, {{rank}} AS rank
  FROM ({{cosines}}) JOIN chunks USING (chunk_id)
), old_hits AS (
  SELECT question_id, list(chunk_id ORDER BY rank) AS old_ids, list(document_id) AS old_pages
  FROM old_ranks WHERE rank <= 5 GROUP BY question_id
), new_hits AS (
  SELECT question_id, list(chunk_id ORDER BY rank) AS new_ids, list(document_id) AS new_pages
  FROM new_ranks WHERE rank <= 5 GROUP BY question_id
)
SELECT q.question_id,
  coalesce(array_to_string(old_ids, ','), '') AS old_chunk_ids,
  coalesce(array_to_string(new_ids, ','), '') AS new_chunk_ids,
  coalesce(len(list_intersect(old_ids, new_ids)), 0) AS shared_chunks,
  coalesce(len(list_intersect(old_pages, new_pages)), 0) AS shared_pages,
  rank AS old_best_rank
FROM questions AS q
LEFT JOIN old_hits USING (question_id) LEFT JOIN new_hits USING (question_id)
LEFT JOIN new_ranks ON new_ranks.question_id = q.question_id AND chunk_id = old_ids[1]
