WITH crawled AS (
    SELECT *, 1 AS load, '' AS record_key, start_offset || '/' || position AS row_path
    FROM ({{resource_records}})
)
SELECT * EXCLUDE (resource, load, record_key) FROM ({{typed_cells: crawled}})
