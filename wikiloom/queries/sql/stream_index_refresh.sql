WITH latest AS ({{latest_landed}}), pages AS ({{with_plain_text: latest}})
SELECT chunk_id, document_id, record_id, title, chunk_text, {{encoded: {{titled_text}}}} AS embedding
FROM ({{chunks_of: pages}}) JOIN (SELECT id AS document_id, record_id FROM latest) USING (document_id)
