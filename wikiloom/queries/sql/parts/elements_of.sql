SELECT response_id, space_key, start_offset,
    generate_subscripts(results, 1) - 1 AS position, coalesce(unnest(results), 'null') AS item
FROM _INPUT_
