WITH latest AS ({{latest_landed}})
SELECT id, title,
    coalesce(list_filter(
        list_transform(ancestors, lambda a, place: {'id': a.id, 'title': a.title, 'level': place}),
        lambda a: a.id <> '' AND a.title <> ''
    ), []) AS ancestors,
    titled_ancestors[-1].id AS parent_id, version, load_id
FROM latest
UNION ALL
SELECT id, title,
    list_transform(ancestors, lambda a:
        CASE WHEN a IS NOT NULL THEN {'id': a.id, 'title': a.title, 'level': NULL::BIGINT} END),
    parent_id, version, NULL
FROM stored_pages ANTI JOIN latest USING (id)
