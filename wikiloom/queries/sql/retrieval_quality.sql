WITH by_ask AS (
    SELECT ask_id, count(helpful) > 0 AS rated,
        coalesce(list(DISTINCT hit_rank) FILTER (helpful), []) AS ranks
    FROM ask_hits
    WHERE hit_rank BETWEEN 1 AND 5
    GROUP BY ask_id
)
SELECT (asked_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS asks,
    count(*) - count(rated) AS empty_asks,
    count(*) FILTER (rated) AS rated_asks,
    avg((len(ranks) > 0)::INT) FILTER (rated) AS success,
    avg(coalesce(1 / list_min(ranks), 0)) FILTER (rated) AS mrr,
    avg(coalesce(
        list_sum(list_transform(ranks, lambda r: 1 / log2(r + 1)))
        / list_sum(list_transform(ranks, lambda r, place: 1 / log2(place + 1))), 0
    )) FILTER (rated) AS ndcg
FROM (SELECT DISTINCT ask_id, asked_at FROM ask_log) LEFT JOIN by_ask USING (ask_id)
GROUP BY day
