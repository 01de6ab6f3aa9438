WITH RECURSIVE reached AS (
    SELECT id, CASE WHEN parent_id IS NULL THEN 'rooted' ELSE 'dangling' END AS state,
        id AS top_id, 0::BIGINT AS depth
    FROM stored_pages
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM stored_pages)
    UNION ALL
    SELECT child.id, state, top_id, depth + 1
    FROM reached JOIN stored_pages AS child ON child.parent_id = reached.id
)
SELECT id, coalesce(state, 'cycle') AS state, top_id, depth
FROM stored_pages LEFT JOIN reached USING (id)
