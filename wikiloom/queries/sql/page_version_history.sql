WITH kept AS (
    SELECT * FROM ({{landed}})
    QUALIFY row_number() OVER (PARTITION BY id, load_id ORDER BY version DESC, record_id DESC) = 1
), marked AS (
    SELECT *, version IS DISTINCT FROM lag(version) OVER by_load
        OR title IS DISTINCT FROM lag(title) OVER by_load
        OR markup IS DISTINCT FROM lag(markup) OVER by_load AS starts
    FROM kept
    WINDOW by_load AS (PARTITION BY id ORDER BY load_id)
), periods AS (
    SELECT id, version, title, min(load_id) AS from_load,
        arg_min(fetched_at, load_id) AS valid_from, count(*) AS loads_seen
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY load_id) AS number FROM marked)
    GROUP BY id, number, version, title
)
SELECT id, from_load, lead(from_load) OVER in_order AS to_load,
    valid_from, lead(valid_from) OVER in_order AS valid_to,
    version, title, loads_seen, lead(from_load) OVER in_order IS NULL AS is_current
FROM periods
WINDOW in_order AS (PARTITION BY id ORDER BY from_load)
