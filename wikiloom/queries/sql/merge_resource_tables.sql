WITH merged AS ({{keyed_records}})
SELECT * EXCLUDE (resource, load)
FROM ({{typed_cells: merged}})
JOIN (SELECT resource, record_key, max(load) AS load FROM merged GROUP BY ALL)
    USING (resource, record_key, load)
