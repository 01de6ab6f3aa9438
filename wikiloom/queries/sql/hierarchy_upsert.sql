SELECT * FROM ({{landed_edges: ({{landed}})}} UNION ALL SELECT *, NULL FROM stored_hierarchy)
QUALIFY row_number() OVER (
    PARTITION BY page_id, ancestor_id ORDER BY load_id DESC NULLS LAST, level
) = 1
