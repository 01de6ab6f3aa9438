{{crawl_tables}},
merged_pages AS (
    SELECT *, CASE WHEN id IN (SELECT id FROM stored_pages) THEN 'replaced' ELSE 'inserted' END AS action
    FROM loaded_pages
    UNION ALL
    SELECT id, title, content, parent_id, space_key, version, updated, 'kept'
    FROM stored_pages ANTI JOIN loaded_pages USING (id)
),
merged_edges AS (
    SELECT * FROM loaded_edges
    UNION ALL
    SELECT * FROM stored_hierarchy ANTI JOIN loaded_edges USING (page_id, ancestor_id)
)
