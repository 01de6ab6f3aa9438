WITH judged AS (
    SELECT ask_id, user_id, asked_at, array_to_string({{words: lower(question)}}, ' ') AS question_form,
        count(hit_rank) = 0 OR (count(helpful) > 0 AND NOT bool_or(helpful)) AS failed
    FROM ask_log LEFT JOIN ask_hits USING (ask_id)
    GROUP BY ask_id, user_id, asked_at, question
)
SELECT question_form, count(*) AS asks, count(*) FILTER (failed) AS failed_asks,
    count(DISTINCT user_id) FILTER (failed) AS failed_users,
    max(asked_at) FILTER (failed) AS last_failed
FROM judged
WHERE question_form <> ''
GROUP BY question_form
HAVING failed_asks > 0
