WITH steps AS (
    SELECT id, unnest(ancestors) AS ancestor, generate_subscripts(ancestors, 1) AS place
    FROM stored_pages
), paths AS (
    SELECT steps.id,
        string_agg(coalesce(nullif(known.title, ''), ancestor.title, '') || ' > ', '' ORDER BY place)
            AS path,
        arg_min(ancestor.id, place) AS root_id,
        count(*) FILTER (known.id IS NULL) AS missing
    FROM steps LEFT JOIN stored_pages AS known ON known.id = ancestor.id
    WHERE ancestor.id IS NOT NULL
    GROUP BY steps.id
)
SELECT id, coalesce(path, '') || coalesce(title, '') AS breadcrumb,
    coalesce(root_id, id) AS root_id, coalesce(missing, 0) AS missing_ancestors
FROM stored_pages LEFT JOIN paths USING (id)
