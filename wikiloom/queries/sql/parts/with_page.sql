SELECT * EXCLUDE (itself, named, scanned), coalesce(itself, named, scanned) AS page,
    CASE WHEN itself IS NOT NULL THEN 'self' WHEN named IS NOT NULL THEN 'named'
        WHEN scanned IS NOT NULL THEN 'scan' END AS found_by
FROM (
    SELECT *,
        CASE WHEN json_exists(item, '$.id') THEN item END AS itself,
        list_filter(
            json_extract(
                item, ['$.data', '$.item', '$.record', '$.value', '$.payload', '$.page', '$.result']
            ),
            lambda v: {{truthy: json_extract(v, '$.id')}}
        )[1] AS named,
        list_filter(
            flatten(list_transform(json_extract(item, '$.*'), lambda v:
                CASE WHEN json_type(v) = 'ARRAY' THEN json_extract(v, '$[*]') ELSE [v] END)),
            lambda v: {{truthy: json_extract(v, '$.id')}}
        )[1] AS scanned
    FROM _INPUT_
)
