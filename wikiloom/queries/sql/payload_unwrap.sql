SELECT raw_id, position, found_by,
    {{json_text: page -> '$.id'}} AS page_id,
    {{json_text: page -> '$.title'}} AS title
FROM ({{with_page: ({{raw_items}})}})
WHERE page IS NOT NULL
