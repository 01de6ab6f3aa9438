WITH attempts AS (
    SELECT space_key, count(*) AS attempts,
        count(*) FILTER (response_id NOT IN (SELECT response_id FROM ({{good_responses}}))) AS failed
    FROM api_responses
    GROUP BY space_key
), offsets AS (
    SELECT space_key, stop_offset, start_offset, len(results) AS size,
        start_offset >= 0 AND start_offset < stop_offset AND start_offset % 100 = 0 AS is_read
    FROM ({{crawl_stops}}) LEFT JOIN ({{request_answers}}) USING (space_key)
)
SELECT space_key,
    CASE WHEN max(attempts) IS NULL THEN 'not_crawled'
        WHEN bool_or(start_offset = stop_offset) THEN 'complete' ELSE 'broken' END AS outcome,
    stop_offset,
    coalesce(max(attempts), 0) AS attempts,
    coalesce(max(failed), 0) AS failed,
    coalesce(sum(size) FILTER (is_read), 0)::BIGINT AS elements,
    count(*) FILTER (is_read AND size < 100 AND start_offset + 100 < stop_offset) AS short_responses,
    count(*) FILTER (start_offset > stop_offset AND size > 0) AS unread_offsets
FROM offsets LEFT JOIN attempts USING (space_key)
GROUP BY space_key, stop_offset
