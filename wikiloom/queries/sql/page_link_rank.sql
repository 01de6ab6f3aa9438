WITH RECURSIVE ids AS (SELECT DISTINCT id FROM ({{landed}})),
links AS MATERIALIZED (
    SELECT DISTINCT * FROM ({{landed_links}})
    WHERE source_id <> target_id AND target_id IN (SELECT id FROM ids)
), nodes AS MATERIALIZED (
    SELECT id, count(*) OVER () AS n,
        (SELECT count(*) FROM links WHERE target_id = id) AS in_links,
        (SELECT count(*) FROM links WHERE source_id = id) AS out_links
    FROM ids
), ranks AS (
    SELECT 0 AS iteration, *, 1 / n AS authority FROM nodes
    UNION ALL
    SELECT iteration + 1, id, n, in_links, out_links, 0.15::DOUBLE / n + 0.85 * (
        coalesce(received, 0) + sum(CASE WHEN out_links = 0 THEN authority ELSE 0 END) OVER () / n
    )
    FROM ranks LEFT JOIN (
        SELECT target_id, sum(authority / out_links) AS received
        FROM ranks JOIN links ON source_id = id
        GROUP BY target_id
    ) ON target_id = id
    WHERE iteration < 20
)
SELECT id, authority, in_links, out_links FROM ranks WHERE iteration = 20
