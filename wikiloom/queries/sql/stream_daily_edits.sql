SELECT space_key, (updated AT TIME ZONE 'UTC')::DATE AS day,
    count(DISTINCT (id, version)) AS edits, count(DISTINCT id) AS pages,
    count(DISTINCT id) FILTER (version = 1) AS new_pages
FROM ({{landed}})
WHERE updated IS NOT NULL
GROUP BY space_key, day
