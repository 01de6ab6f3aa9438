WITH typed AS (
    SELECT coalesce(space_type, 'unknown') AS space_type, space_key, updated,
        len({{words: content}}) AS length, len(ancestors) AS depth,
        list_filter(labels, lambda label: label <> '') AS labels
    FROM stored_pages LEFT JOIN wiki_spaces USING (space_key)
)
SELECT ['space', 'type', 'all'][1 + grouping(space_type) + grouping(space_key)] AS grain,
    space_type, space_key, count(*) AS pages, sum(length)::BIGINT AS words,
    count(*) FILTER (length = 0) AS blank_pages, median(length)::DOUBLE AS median_words,
    len(list_distinct(flatten(list(labels)))) AS distinct_labels,
    max(depth) AS max_depth, max(updated) AS last_updated
FROM typed
GROUP BY ROLLUP (space_type, space_key)
HAVING count(*) > 0
