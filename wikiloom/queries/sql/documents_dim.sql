SELECT id AS document_id, title, content, parent_id, space_key, space_name, version, updated,
    len(ancestors) AS depth, len(labels) AS label_count, len({{words: content}}) AS word_count
FROM stored_pages
