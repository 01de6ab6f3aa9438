WITH places AS (
    SELECT id, load_id, space_key,
        list_filter(list_transform(ancestors, lambda a: a.id), lambda step: step <> '') AS path
    FROM ({{landed}})
    WHERE ancestors IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, load_id ORDER BY version DESC, record_id DESC) = 1
)
SELECT n.id, n.load_id,
    CASE WHEN n.space_key <> o.space_key THEN 'space'
        WHEN n.path[-1] IS DISTINCT FROM o.path[-1] THEN 'parent' ELSE 'ancestor' END AS move,
    o.path[-1] AS old_parent, n.path[-1] AS new_parent,
    o.space_key AS old_space, n.space_key AS new_space
FROM places AS n ASOF JOIN places AS o ON n.id = o.id AND n.load_id > o.load_id
WHERE n.space_key <> o.space_key OR n.path <> o.path
