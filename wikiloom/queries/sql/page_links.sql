WITH known AS (SELECT id FROM ({{landed}}) UNION SELECT id FROM stored_pages)
SELECT source_id, target_id, count(*) AS links, target_id NOT IN (SELECT id FROM known) AS dead
FROM ({{landed_links}})
GROUP BY source_id, target_id
