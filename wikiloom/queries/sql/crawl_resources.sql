SELECT * EXCLUDE (record),
  CASE resource WHEN 'labels' THEN {{json_text: record -> '$.name'}}
    ELSE {{json_text: record -> '$.id'}} END AS record_key
FROM ({{resource_records}})
