SELECT chunk_id,
    CASE status WHEN 'missing' THEN 'added' WHEN 'faulty' THEN 'repaired'
        WHEN 'outdated' THEN 'refreshed' ELSE 'kept' END AS action,
    CASE WHEN status = 'ready' THEN embedding ELSE {{encoded: {{titled_text}}}} END AS embedding
FROM ({{chunk_status}})
