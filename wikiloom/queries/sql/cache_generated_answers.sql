WITH remaining AS (
    FROM wiki_chunks ANTI JOIN ({{deleted_pages}}) AS deleted ON deleted.id = document_id
), contexts_after AS (
    SELECT ask_id, question, {{context: hit_rank}} AS context
    FROM (SELECT DISTINCT ask_id, question FROM ask_log)
    LEFT JOIN (
        SELECT DISTINCT ask_id, hit_rank, title, chunk_text FROM ask_hits JOIN remaining USING (chunk_id)
    ) USING (ask_id)
    GROUP BY ask_id, question
), prompts AS (
    SELECT 1::BIGINT AS run, 200 AS model, ask_id, {{cut_prompt}} AS prompt FROM ({{logged_contexts}})
    UNION ALL
    SELECT run, model, ask_id, {{cut_prompt}}
    FROM contexts_after, (VALUES (2, 200), (3, 100)) AS runs(run, model)
)
SELECT run, ask_id,
    {{stripped: string_split(
        prompt || ' ' || regexp_extract(prompt, '\nContent: ([^\n]*)', 1)[:model], 'Answer:'
    )[-1]}} AS answer,
    CASE WHEN run > min(run) OVER (PARTITION BY model, prompt) THEN 'cached'
        WHEN ask_id = min(ask_id) OVER (PARTITION BY run, prompt) THEN 'generated'
        ELSE 'shared' END AS origin
FROM prompts
