WITH sources AS (
    SELECT id, id AS source_id, 0::BIGINT AS distance FROM stored_pages
    UNION ALL
    SELECT id, unnest(ancestors).id, len(ancestors) + 1 - generate_subscripts(ancestors, 1)
    FROM stored_pages
)
SELECT id, label, arg_min(source_id, distance) AS source_id, min(distance) AS distance
FROM sources JOIN (SELECT id AS source_id, unnest(labels) AS label FROM stored_pages) USING (source_id)
WHERE label <> ''
GROUP BY id, label
