SELECT id, title, space_key, version, load_id, record_id, deliveries
FROM ({{latest_landed}})
JOIN (SELECT id, count(*) AS deliveries FROM landed_pages GROUP BY id) USING (id)
UNION ALL
SELECT id, title, space_key, version, NULL, NULL, 0
FROM stored_pages ANTI JOIN landed_pages USING (id)
