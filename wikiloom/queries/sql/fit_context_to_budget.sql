WITH measured AS (
    SELECT *, {{spaced_words: context}} AS pieces,
        greatest(1024 - 3 - len({{words: question}}), 0) AS budget
    FROM ({{logged_contexts}})
), shortened AS (
    SELECT ask_id, question, greatest(len(pieces) - budget, 0) AS dropped_tokens,
        CASE WHEN len(pieces) > budget THEN coalesce(array_to_string(pieces[:budget], ''), '')
            ELSE context END AS kept
    FROM measured
), prompts AS (
    SELECT ask_id, {{prompt: kept}} AS prompt, len({{words: {{prompt: kept}}}}) AS tokens, dropped_tokens
    FROM shortened
)
SELECT *, tokens <= 1024 AS fits FROM prompts
