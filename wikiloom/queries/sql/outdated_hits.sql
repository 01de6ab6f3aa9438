WITH shown AS (
    SELECT DISTINCT ask_id, hit_rank, chunk_id, document_id, built_at, asked_at
    FROM ask_hits JOIN ask_log USING (ask_id) JOIN wiki_chunks USING (chunk_id)
), in_force AS (
    SELECT shown.*, version, updated AS edited_at
    FROM shown JOIN ({{landed}}) ON id = document_id AND updated <= asked_at
    QUALIFY row_number() OVER (PARTITION BY ask_id, hit_rank ORDER BY updated DESC, version DESC) = 1
)
SELECT ask_id, hit_rank, chunk_id, document_id, version, edited_at,
    (epoch_us(asked_at) - epoch_us(edited_at)) // 1000000 AS lag_seconds
FROM in_force
WHERE edited_at > built_at
