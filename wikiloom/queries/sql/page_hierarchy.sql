WITH items AS ({{accepted: ({{raw_items}})}})
SELECT raw_id, position, level, page_id, ancestor_id FROM ({{item_edges: items}})
