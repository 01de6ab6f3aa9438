WITH RECURSIVE walked AS (
    -- A node without keys is a whole row of its table.
    SELECT resource, []::VARCHAR[][] AS lists, []::VARCHAR[] AS keys, load, record_key, space_key,
        row_path, record AS node
    FROM _INPUT_
    UNION ALL
    SELECT resource, if(is_list, list_append(lists, if(keys = [], ['value'], keys)), lists),
        if(is_list, [], list_append(keys, member.key)), load, record_key, space_key,
        if(is_list, row_path || '/' || member.key, row_path), member.value
    FROM (
        SELECT *, json_type(node) = 'ARRAY' AS is_list FROM walked
        WHERE json_type(node) IN ('ARRAY', 'OBJECT')
    ), json_each(node) AS member
), nodes AS (
    SELECT array_to_string([resource] || flatten(lists), '__') AS plain_name,
        dense_rank() OVER (PARTITION BY plain_name ORDER BY first_load, lists) AS namesake,
        concat_ws('_', plain_name, nullif(namesake, 1)) AS table_name,
        if(keys = [], NULL, array_to_string(keys, '__')) AS name,
        resource, load, record_key, space_key, row_path, node
    FROM (SELECT *, min(load) OVER (PARTITION BY resource, lists) AS first_load FROM walked)
), scalars AS (
    SELECT table_name, load, record_key, space_key, row_path,
        coalesce(name, 'value') AS name, node ->> '$' AS text,
        CASE WHEN json_type(node) = 'BOOLEAN' THEN 'boolean'
            WHEN json_type(node) LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL THEN 'bigint'
            WHEN json_type(node) <> 'VARCHAR' THEN 'double'
            WHEN regexp_full_match(upper(text),
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                AND try_cast(upper(text) AS TIMESTAMPTZ) IS NOT NULL THEN 'timestamp'
            ELSE 'string' END AS kind
    FROM nodes
    WHERE json_type(node) NOT IN ('ARRAY', 'OBJECT', 'NULL')
), usual AS (
    SELECT table_name, name, first(kind ORDER BY load, times DESC, kind) AS usual_kind
    FROM (SELECT table_name, name, load, kind, count(*) AS times FROM scalars GROUP BY ALL)
    GROUP BY ALL
)
SELECT table_name, resource, load, record_key, space_key, row_path,
    if(kind = usual_kind, name, name || '__v_' || kind) AS column_name,
    if(kind = 'boolean', text, NULL)::BOOLEAN AS as_boolean,
    if(kind = 'bigint', text, NULL)::BIGINT AS as_bigint,
    if(kind = 'double', text, NULL)::DOUBLE AS as_double,
    if(kind = 'timestamp', upper(text), NULL)::TIMESTAMPTZ AS as_timestamp,
    if(kind = 'string', text, NULL) AS as_string
FROM (SELECT * EXCLUDE (name) FROM nodes WHERE name IS NULL)
LEFT JOIN (scalars JOIN usual USING (table_name, name))
    USING (table_name, load, record_key, space_key, row_path)
