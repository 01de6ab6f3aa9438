SELECT * EXCLUDE (ancestor), id AS page_id, {{json_text: ancestor -> '$.id'}} AS ancestor_id
FROM (
    SELECT * EXCLUDE (listed), unnest(listed) AS ancestor, generate_subscripts(listed, 1) AS level
    FROM (SELECT * EXCLUDE (page, item), json_extract(page, '$.ancestors[*]') AS listed FROM _INPUT_)
)
WHERE {{truthy: ancestor -> '$.id'}} AND ancestor_id IS NOT NULL
