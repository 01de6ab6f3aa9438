SELECT * FROM ({{good_responses}})
QUALIFY row_number() OVER (PARTITION BY space_key, start_offset ORDER BY response_id DESC) = 1
