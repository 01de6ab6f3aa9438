SELECT id, coalesce(n.space_key, o.space_key) AS space_key,
    CASE WHEN o.id IS NULL THEN 'new' WHEN n.id IS NULL THEN 'unseen'
        WHEN n.version > coalesce(o.version, 0) THEN 'newer'
        WHEN n.version < coalesce(o.version, 0) THEN 'older' ELSE 'same' END AS change,
    CASE WHEN o.id IS NOT NULL THEN coalesce(o.version, 0) END AS old_version,
    n.version AS new_version,
    coalesce(o.id = n.id AND o.title IS DISTINCT FROM n.title, false) AS renamed,
    coalesce(o.space_key <> n.space_key, false) AS changed_space
FROM stored_pages AS o FULL JOIN ({{latest_landed}}) AS n USING (id)
