WITH found AS (
    SELECT *, rank = min(rank) OVER (PARTITION BY question_id, document_id) AS best_of_page
    FROM hits JOIN chunks USING (chunk_id)
), contexts AS (
    SELECT question_id, question,
        coalesce(string_agg(chunk_id, ',' ORDER BY rank), '') AS chunk_ids,
        coalesce(string_agg(document_id, ',' ORDER BY rank) FILTER (best_of_page), '') AS sources,
        arg_min(score, rank) AS top_score,
        {{context: rank}} AS context
    FROM asked LEFT JOIN found USING (question_id)
    GROUP BY question_id, question
), prompts AS (
    SELECT *, len({{words: {{prompt: context}}}}) > 1024 AS truncated, {{cut_prompt}} AS prompt
    FROM contexts
)
SELECT *, {{generated_answer}} AS answer FROM prompts
