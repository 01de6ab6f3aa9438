WITH items AS ({{accepted: ({{raw_items}})}})
SELECT raw_id, position, id, title, content, markup AS content_html, ancestors, parent_id,
    space_key, space_name, labels, version, updated AS created, updated
FROM ({{with_record: items}})
