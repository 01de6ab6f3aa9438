WITH listed AS (SELECT {{json_text: page -> '$.id'}} AS id FROM ({{with_page: ({{crawled_items}})}})),
safe AS (SELECT space_key FROM ({{audit}}) WHERE outcome = 'complete' AND unread_offsets = 0)
SELECT id, space_key FROM stored_pages SEMI JOIN safe USING (space_key) ANTI JOIN listed USING (id)
