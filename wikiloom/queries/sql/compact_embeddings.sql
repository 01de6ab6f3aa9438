SELECT chunk_id, vector_id, versions, len(embedding) AS dimension,
    CASE WHEN embedding IS NULL THEN 'null_vector'
        WHEN len(embedding) <> 64 THEN 'wrong_length'
        WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 64 THEN 'bad_value'
        WHEN {{usable: embedding}} THEN 'usable' ELSE 'zero' END AS state,
    CASE WHEN {{usable: embedding}}
        THEN sqrt(list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x))) END AS norm
FROM ({{last_vectors}})
