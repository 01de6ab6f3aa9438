WITH answers AS (
  SELECT DISTINCT ask_id, {{terms: string_split(model_output, 'Answer:')[-1]}} AS said FROM ask_log
), said AS (
  SELECT DISTINCT ask_id, unnest(said) AS term FROM answers
), known AS (
  SELECT DISTINCT ask_id, hit_rank, chunk_id, document_id, unnest({{terms: {{titled_text}}}}) AS term
  FROM ask_hits JOIN wiki_chunks USING (chunk_id)
), missing AS (
  SELECT ask_id, list(term ORDER BY term) AS terms
  FROM said ANTI JOIN known USING (ask_id, term) GROUP BY ask_id
), cited AS (
  SELECT ask_id, chunk_id, document_id
  FROM said JOIN known USING (ask_id, term)
  GROUP BY ask_id, hit_rank, chunk_id, document_id
  QUALIFY row_number() OVER (PARTITION BY ask_id ORDER BY count(*) DESC, hit_rank) = 1
), counted AS (
  SELECT ask_id, len(list_distinct(said)) AS terms, coalesce(missing.terms, []) AS unsupported
  FROM answers LEFT JOIN missing USING (ask_id)
)
SELECT counted.*, (terms - len(unsupported)) / nullif(terms, 0) AS support,
  chunk_id AS cited_chunk_id, document_id AS cited_document_id
FROM counted LEFT JOIN cited USING (ask_id)
