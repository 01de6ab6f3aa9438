SELECT space_key, start_offset, position, response_id, {{json_text: item -> '$.id'}} AS page_id
FROM ({{crawled_items}})
