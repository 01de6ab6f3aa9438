WITH selected AS (
  SELECT *, CASE resource
    WHEN 'pages' THEN [item]
    WHEN 'ancestors' THEN json_extract(item, '$.ancestors[*]')
    ELSE json_extract(item, '$.metadata.labels.results[*]') END AS records
  FROM ({{crawled_items}}), unnest(['pages', 'ancestors', 'labels']) AS listed(resource)
), records AS (
  SELECT resource, space_key, start_offset, response_id, position AS outer_place,
    generate_subscripts(records, 1) AS inner_place, unnest(records) AS record
  FROM selected
)
SELECT resource, space_key, start_offset,
  row_number() OVER (PARTITION BY resource, response_id ORDER BY outer_place, inner_place) - 1
    AS position,
  response_id, record
FROM records
