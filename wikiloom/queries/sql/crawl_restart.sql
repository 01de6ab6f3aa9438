WITH stops AS ({{crawl_stops}}), answers AS ({{request_answers}}),
requests AS (
    SELECT space_key, wave, 100 * unnest(range((1 << wave) - 1, (2 << wave) - 1)) AS start_offset
    FROM stops, range(30) AS waves(wave)
    WHERE stop_offset >= 100 * ((1 << wave) - 1)
    UNION ALL
    -- The second run starts by retrying the first request of each space where that failed.
    SELECT space_key, 1, 0
    FROM stops ANTI JOIN (FROM answers WHERE start_offset = 0) USING (space_key)
)
SELECT space_key, wave, least(wave + 1, 2) AS run, count(*) AS requests, count(results) AS answered,
    coalesce(sum(len(results)), 0)::BIGINT AS elements
FROM requests LEFT JOIN answers USING (space_key, start_offset)
GROUP BY space_key, wave
