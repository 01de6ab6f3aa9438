WITH {{crawl_tables}}
SELECT id AS page_id, ancestor_id, level, title, space_key, version
FROM loaded_pages LEFT JOIN loaded_edges ON loaded_edges.page_id = id
