crawled AS ({{accepted: ({{crawled_items}})}}),
loaded_pages AS (
    SELECT id, title, content, parent_id, space_key, version, updated
    FROM ({{with_record: crawled}})
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY version DESC NULLS LAST, response_id DESC, position DESC
    ) = 1
),
loaded_edges AS (
    SELECT page_id, ancestor_id, min(level) AS level FROM ({{item_edges: crawled}}) GROUP BY ALL
)
