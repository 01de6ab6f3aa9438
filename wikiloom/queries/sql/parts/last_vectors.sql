SELECT *, count(*) OVER (PARTITION BY chunk_id) AS versions
FROM chunk_embeddings
WHERE chunk_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY vector_id DESC) = 1
