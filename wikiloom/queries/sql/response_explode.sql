SELECT response_id, position, space_key, start_offset,
    {{json_text: item -> '$.id'}} AS page_id,
    {{json_text: item -> '$.title'}} AS title,
    item::VARCHAR AS payload
FROM ({{elements_of: ({{good_responses}})}})
