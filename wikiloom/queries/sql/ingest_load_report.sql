WITH {{crawl_tables}}, fates AS (
  SELECT space_key, CASE
    WHEN json_type(item) <> 'OBJECT' THEN 'not_object'
    WHEN page IS NULL THEN 'no_page'
    WHEN {{json_text: page -> '$.id'}} IS NULL THEN 'null_id'
    WHEN NOT json_exists(page, '$.title') THEN 'no_title'
    ELSE 'accepted' END AS fate
  FROM ({{with_page: ({{crawled_items}})}})
  UNION ALL
  SELECT space_key, if(id IN (SELECT id FROM stored_pages), 'pages_replaced', 'pages_inserted')
  FROM loaded_pages
  UNION ALL
  SELECT space_key, if(stored.level IS NULL, 'edges_inserted', 'edges_replaced')
  FROM loaded_edges LEFT JOIN stored_hierarchy AS stored USING (page_id, ancestor_id)
  JOIN loaded_pages ON id = page_id
)
SELECT space_key, outcome,
  count(fate) FILTER (fate NOT SIMILAR TO '(pages|edges)_.*') AS items,
  count(*) FILTER (fate = 'not_object') AS not_object,
  count(*) FILTER (fate = 'no_page') AS no_page,
  count(*) FILTER (fate = 'null_id') AS null_id,
  count(*) FILTER (fate = 'no_title') AS no_title,
  count(*) FILTER (fate = 'accepted') - count(*) FILTER (fate LIKE 'pages%') AS superseded,
  count(*) FILTER (fate = 'pages_inserted') AS pages_inserted,
  count(*) FILTER (fate = 'pages_replaced') AS pages_replaced,
  count(*) FILTER (fate = 'edges_inserted') AS edges_inserted,
  count(*) FILTER (fate = 'edges_replaced') AS edges_replaced
FROM ({{audit}}) LEFT JOIN fates USING (space_key)
GROUP BY space_key, outcome
