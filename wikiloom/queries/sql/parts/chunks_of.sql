SELECT id || '-' || chunk_index AS chunk_id, id AS document_id, chunk_index, title, chunk_text,
    word_count
FROM ({{windows: (SELECT id, title, content FROM _INPUT_)}})
