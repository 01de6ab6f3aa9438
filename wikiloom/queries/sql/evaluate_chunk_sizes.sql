WITH sizes AS (
  SELECT chunk_size, chunk_size // 5 AS overlap, chunk_size - overlap AS step
  FROM unnest([100, 200, 400]::BIGINT[]) AS given(chunk_size)
), starts AS (
  SELECT *, unnest(range(0, len(all_words), step)) AS start
  FROM sizes, (SELECT id, title, {{words: content}} AS all_words FROM stored_pages)
), chunks AS (
  SELECT chunk_size, id, title, all_words[start + 1:start + chunk_size] AS own_words,
    array_to_string(own_words, ' ') AS chunk_text
  FROM starts WHERE start = 0 OR len(all_words) > start + overlap
), vectors AS MATERIALIZED (
  SELECT chunk_size, id, ({{encoded: {{titled_text}}}})::DOUBLE[] AS embedding FROM chunks
), asked AS MATERIALIZED (
  SELECT ask_id, ({{encoded: question}})::DOUBLE[] AS wanted
  FROM (SELECT DISTINCT ask_id, question FROM ask_log)
), scores AS (
  SELECT chunk_size, ask_id, id, bool_or(helpful) AS good,
    max(round(list_cosine_similarity(wanted, embedding), 9)) AS score
  FROM ask_hits JOIN wiki_chunks USING (chunk_id) JOIN asked USING (ask_id)
  JOIN vectors ON id = document_id
  WHERE helpful IS NOT NULL AND {{usable: wanted}} AND {{usable: embedding}}
  GROUP BY ALL
), compared AS (
  SELECT chunk_size, count(DISTINCT ask_id) AS asks, count(*) AS pairs,
    avg((sign(better.score - worse.score) + 1) / 2) AS agreement
  FROM scores AS better JOIN scores AS worse USING (chunk_size, ask_id)
  WHERE better.good AND NOT worse.good GROUP BY chunk_size
), costs AS (
  SELECT chunk_size, count(id) AS chunks, coalesce(sum(len(own_words)), 0)::BIGINT AS chunk_words
  FROM sizes LEFT JOIN chunks USING (chunk_size) GROUP BY chunk_size
)
SELECT costs.*, coalesce(asks, 0) AS asks, coalesce(pairs, 0) AS pairs, agreement
FROM costs LEFT JOIN compared USING (chunk_size)
