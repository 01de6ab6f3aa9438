SELECT ask_id, prompt, full_tokens, len({{words: prompt}}) AS kept_tokens,
    full_tokens > 1024 AS truncated
FROM (
    SELECT ask_id, {{cut_prompt}} AS prompt, len({{words: {{prompt: context}}}}) AS full_tokens
    FROM ({{logged_contexts}})
)
