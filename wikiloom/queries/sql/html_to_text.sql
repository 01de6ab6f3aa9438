WITH bodies AS (SELECT record_id, body.storage.value AS markup FROM landed_pages)
SELECT record_id, content FROM ({{with_plain_text: bodies}})
