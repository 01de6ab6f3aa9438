WITH with_fields AS (
    SELECT * EXCLUDE (page, item),
        CASE WHEN json_exists(page, '$.body.storage.value')
            THEN {{json_text: page -> '$.body.storage.value'}} ELSE '' END AS markup,
        list_transform(
            list_filter(json_extract(page, '$.ancestors[*]'), lambda a:
                {{truthy: a -> '$.id'}} AND {{truthy: a -> '$.title'}}),
            lambda a: struct_pack(
                id := {{json_text: a -> '$.id'}}, title := {{json_text: a -> '$.title'}})
        ) AS ancestors,
        CASE WHEN json_exists(page, '$.space.name')
            THEN {{json_text: page -> '$.space.name'}} ELSE '' END AS space_name,
        list_transform(
            list_filter(json_extract(page, '$.metadata.labels.results[*].name'),
                lambda name: {{truthy: name}}),
            lambda name: {{json_text: name}}
        ) AS labels,
        CASE WHEN NOT json_exists(page, '$.version.number') THEN 0
            WHEN json_type(page, '$.version.number') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(page ->> '$.version.number' AS BIGINT) END AS version,
        {{instant: (page ->> '$.version.when')}} AS updated
    FROM _INPUT_
)
SELECT *, ancestors[-1].id AS parent_id FROM ({{with_plain_text: with_fields}})
