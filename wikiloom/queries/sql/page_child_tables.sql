WITH latest AS ({{latest_landed}})
SELECT 'ancestors' AS child_table, id AS page_id,
    generate_subscripts(titled_ancestors, 1) - 1 AS list_index,
    unnest(titled_ancestors).id AS element, unnest(titled_ancestors).title AS title
FROM latest
UNION ALL
SELECT 'labels', id, generate_subscripts(labels, 1) - 1, unnest(labels), NULL FROM latest
