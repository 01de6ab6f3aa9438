WITH vanished AS ({{deleted_pages}}),
shown AS (
  SELECT 'built' AS stage, id, space_key FROM stored_pages
  UNION ALL SELECT 'purged', id, space_key FROM stored_pages ANTI JOIN vanished USING (id)
), vectors AS MATERIALIZED (
  SELECT document_id AS id, ({{encoded: {{titled_text}}}})::DOUBLE[] AS embedding
  FROM ({{chunks_of: stored_pages}})
)
SELECT stage, space_key, count(DISTINCT id) AS documents, count(embedding) AS chunks,
  count(embedding) AS vectors, avg(sqrt(list_dot_product(embedding, embedding))) AS mean_norm
FROM shown LEFT JOIN vectors USING (id)
GROUP BY stage, space_key
