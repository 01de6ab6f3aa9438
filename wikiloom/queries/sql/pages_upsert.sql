WITH latest AS ({{latest_landed}})
SELECT id, title, content, titled_ancestors[-1].id AS parent_id, space_key, space_name, labels,
    version, updated, load_id
FROM ({{with_plain_text: latest}})
UNION ALL
SELECT id, title, content, parent_id, space_key, space_name, labels, version, updated, NULL
FROM stored_pages ANTI JOIN latest USING (id)
