WITH new_pages AS (
    SELECT min(load_id) AS first_load FROM ({{landed}}) ANTI JOIN stored_pages USING (id) GROUP BY id
), new_edges AS (
    SELECT min(load_id) AS first_load
    FROM ({{landed_edges: ({{landed}})}}) ANTI JOIN stored_hierarchy USING (page_id, ancestor_id)
    GROUP BY page_id, ancestor_id
), loads AS (
    SELECT load_id, count(*) AS records, count(*) - count(id) AS rejected, count(DISTINCT id) AS ids
    FROM landed_pages
    GROUP BY load_id
)
SELECT load_id, records, rejected,
    (SELECT count(*) FROM new_pages WHERE first_load = load_id) AS pages_inserted,
    ids - (SELECT count(*) FROM new_pages WHERE first_load = load_id) AS pages_replaced,
    (SELECT count(*) FROM new_edges WHERE first_load = load_id) AS edges_inserted,
    (SELECT count(*) FROM stored_pages)
        + (SELECT count(*) FROM new_pages WHERE first_load <= load_id) AS pages_after,
    (SELECT count(*) FROM stored_hierarchy)
        + (SELECT count(*) FROM new_edges WHERE first_load <= load_id) AS edges_after
FROM loads
