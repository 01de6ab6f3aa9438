SELECT id AS source_id, unnest(regexp_extract_all(markup, 'href="/wiki/pages/([0-9]+)', 1)) AS target_id
FROM ({{latest_landed}})
