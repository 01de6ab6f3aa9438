SELECT id AS page_id, ancestor.id AS ancestor_id, level, load_id
FROM (
    SELECT id, load_id, unnest(ancestors) AS ancestor, generate_subscripts(ancestors, 1) AS level
    FROM _INPUT_
)
WHERE ancestor.id <> ''
