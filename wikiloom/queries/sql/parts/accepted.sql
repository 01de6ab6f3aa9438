SELECT *, {{json_text: page -> '$.id'}} AS id, {{json_text: page -> '$.title'}} AS title
FROM ({{with_page: _INPUT_}})
WHERE id IS NOT NULL AND json_exists(page, '$.title')
