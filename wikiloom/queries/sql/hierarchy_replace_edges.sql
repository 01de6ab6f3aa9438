WITH latest AS ({{latest_landed}}),
new_edges AS (
    SELECT page_id, ancestor_id, min(level) AS new_level FROM ({{landed_edges: latest}}) GROUP BY ALL
), old_edges AS (
    SELECT page_id, ancestor_id, level AS old_level
    FROM stored_hierarchy
    WHERE page_id IN (SELECT id FROM latest)
)
SELECT page_id, ancestor_id,
    CASE WHEN old_level IS NULL THEN 'added' WHEN new_level IS NULL THEN 'removed'
        ELSE 'shifted' END AS action,
    old_level, new_level
FROM old_edges FULL JOIN new_edges USING (page_id, ancestor_id)
WHERE old_level IS DISTINCT FROM new_level
