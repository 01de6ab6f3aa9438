SELECT DISTINCT ask_id, hit_rank, question, chunk_id, helpful,
    (epoch_us(rated_at) - epoch_us(asked_at)) // 1000 AS delay_ms
FROM ask_hits JOIN ask_log USING (ask_id)
WHERE helpful IS NOT NULL AND epoch_us(rated_at) - epoch_us(asked_at) BETWEEN 0 AND 3600000000
