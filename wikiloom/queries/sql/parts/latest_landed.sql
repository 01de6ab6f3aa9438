SELECT * FROM ({{landed}})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_id DESC, version DESC, record_id DESC) = 1
