WITH arrived AS (
    SELECT 'pages' AS resource, 1 AS load, raw_id AS arrival, position, space_key, page AS record
    FROM ({{with_page: ({{raw_items}})}})
    UNION ALL
    SELECT resource, 2, response_id, position, space_key, record FROM ({{resource_records}})
), keyed AS (
    SELECT *, '' AS row_path,
        CASE resource WHEN 'labels' THEN {{json_text: record -> '$.name'}}
            ELSE {{json_text: record -> '$.id'}} END AS record_key
    FROM arrived
)
SELECT * FROM keyed
WHERE record_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY resource, load, record_key ORDER BY arrival DESC, position DESC
) = 1
