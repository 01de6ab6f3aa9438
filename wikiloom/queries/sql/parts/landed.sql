SELECT record_id, load_id, space_key, fetched_at, id, title, ancestors,
    body.storage.value AS markup,
    coalesce(space.name, '') AS space_name,
    coalesce(list_filter(
        list_transform(metadata.labels.results, lambda label: label.name), lambda name: name <> ''
    ), []) AS labels,
    list_filter(ancestors, lambda a: a.id <> '' AND a.title <> '') AS titled_ancestors,
    coalesce(landed_pages.version.number, 0) AS version,
    {{instant: landed_pages.version."when"}} AS updated
FROM landed_pages
WHERE id IS NOT NULL
