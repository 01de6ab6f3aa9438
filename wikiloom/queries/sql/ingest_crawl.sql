WITH {{merged_tables}}
SELECT merged_pages.*, count(level) AS edge_count, coalesce(sum(level), 0)::BIGINT AS level_sum
FROM merged_pages LEFT JOIN merged_edges ON page_id = id
GROUP BY ALL
