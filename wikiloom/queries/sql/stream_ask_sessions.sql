WITH marked AS (
    SELECT *, coalesce(epoch_us(asked_at) - epoch_us(lag(asked_at) OVER in_order) > 1800000000, true)
        AS starts
    FROM (SELECT DISTINCT ask_id, user_id, asked_at, question FROM ask_log WHERE user_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY asked_at, ask_id)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY asked_at, ask_id) AS number
    FROM marked
)
SELECT user_id, min(asked_at) AS started_at, max(asked_at) AS ended_at, count(*) AS asks,
    last(question ORDER BY asked_at, ask_id) AS last_question
FROM numbered
GROUP BY user_id, number
