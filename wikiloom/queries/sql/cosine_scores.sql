SELECT question_id, least(floor(round(10 * score, 8)), 9)::BIGINT AS band,
    count(*) AS chunks, min(score) AS min_score, max(score) AS max_score
FROM ({{cosines}})
GROUP BY question_id, band
