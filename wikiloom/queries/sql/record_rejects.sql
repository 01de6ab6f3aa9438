SELECT raw_id, position, space_key,
    CASE WHEN payload IS NULL THEN 'null_payload'
        WHEN NOT json_valid(payload) THEN 'bad_json'
        WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN page IS NULL THEN 'no_page'
        WHEN {{json_text: page -> '$.id'}} IS NULL THEN 'null_id'
        WHEN NOT json_exists(page, '$.title') THEN 'no_title' END AS reason
FROM ({{with_page: ({{raw_items}})}})
WHERE reason IS NOT NULL
UNION ALL
SELECT raw_id, 0, space_key, 'no_page' FROM raw_pages ANTI JOIN ({{raw_items}}) USING (raw_id)
