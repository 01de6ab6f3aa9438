WITH read_answers AS (
    SELECT * FROM ({{request_answers}}) JOIN ({{crawl_stops}}) USING (space_key)
    WHERE start_offset >= 0 AND start_offset < stop_offset AND start_offset % 100 = 0
)
{{elements_of: read_answers}}
