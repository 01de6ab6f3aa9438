SELECT response_id, space_key, start_offset, json_extract(parsed, '$.results[*]') AS results
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS parsed FROM api_responses)
WHERE http_status = 200 AND json_type(parsed, '$.results') = 'ARRAY'
