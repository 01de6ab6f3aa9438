WITH items AS ({{accepted: ({{elements_of: ({{good_responses}})}})}}),
edge_counts AS (
    SELECT id, count(DISTINCT ancestor_id) AS edges FROM ({{item_edges: items}}) GROUP BY id
)
SELECT id, title, content, parent_id, space_key, version, response_id, coalesce(edges, 0) AS edge_count
FROM ({{with_record: items}}) LEFT JOIN edge_counts USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, position DESC) = 1
