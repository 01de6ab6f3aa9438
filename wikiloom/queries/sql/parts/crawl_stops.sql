WITH RECURSIVE filled AS (
    SELECT space_key, start_offset FROM ({{request_answers}}) WHERE len(results) > 0
), requested AS (
    SELECT space_key, 0::BIGINT AS start_offset FROM wiki_spaces
    UNION ALL
    SELECT space_key, start_offset + 100 FROM requested JOIN filled USING (space_key, start_offset)
)
SELECT space_key, max(start_offset) AS stop_offset FROM requested GROUP BY space_key
