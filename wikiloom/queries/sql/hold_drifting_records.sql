WITH arrived AS (
    SELECT resource, 1 AS load, response_id AS arrival, position, space_key, record
    FROM ({{resource_records}})
    WHERE resource = 'pages'
    UNION ALL
    SELECT 'pages', 2, raw_id, position, space_key, page FROM ({{with_page: ({{raw_items}})}})
), latest AS (
    SELECT *
    FROM (SELECT *, '' AS row_path, {{json_text: record -> '$.id'}} AS record_key FROM arrived)
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY load, record_key ORDER BY arrival DESC, position DESC
    ) = 1
), typed AS (
    SELECT load, record_key, table_name,
        CASE WHEN as_boolean IS NOT NULL THEN 'boolean' WHEN as_bigint IS NOT NULL THEN 'bigint'
            WHEN as_double IS NOT NULL THEN 'double' WHEN as_timestamp IS NOT NULL THEN 'timestamp'
            WHEN as_string IS NOT NULL THEN 'string' END AS value_type,
        regexp_replace(column_name, '__v_' || value_type || '$', '') AS place
    FROM ({{typed_cells: latest}})
), known AS (
    SELECT DISTINCT table_name, place, value_type FROM typed
    WHERE load = 1 AND value_type IS NOT NULL
), drift AS (
    SELECT record_key, table_name, place AS column_name, value_type,
        CASE WHEN [table_name, place] IN (SELECT [table_name, place] FROM known) THEN 'new_type'
            WHEN table_name IN (SELECT table_name FROM known) THEN 'new_column'
            ELSE 'new_table' END AS change,
        n_values
    FROM (SELECT *, count(*) AS n_values FROM typed WHERE load = 2 GROUP BY ALL)
    ANTI JOIN known USING (table_name, place, value_type)
    WHERE value_type IS NOT NULL AND EXISTS (FROM known)
), stored AS (
    SELECT record_key, arg_max(n_values, load) AS stored_values
    FROM (SELECT record_key, load, count(value_type) AS n_values FROM typed GROUP BY ALL)
    WHERE load = 1 OR record_key NOT IN (SELECT record_key FROM drift)
    GROUP BY ALL
)
SELECT * FROM stored FULL JOIN drift USING (record_key)
