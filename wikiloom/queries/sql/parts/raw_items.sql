SELECT raw_id, space_key, payload, generate_subscripts(items, 1) - 1 AS position, unnest(items) AS item
FROM (
    SELECT *, CASE WHEN json_type(parsed) = 'ARRAY'
        THEN list_transform(json_extract(parsed, '$[*]'), lambda e: coalesce(e, 'null'))
        ELSE [parsed] END AS items
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS parsed FROM raw_pages)
)
