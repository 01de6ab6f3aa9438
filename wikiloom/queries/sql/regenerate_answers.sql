WITH prompts AS (SELECT ask_id, {{cut_prompt}} AS prompt FROM ({{logged_contexts}})),
logged AS (
    SELECT DISTINCT ask_id, {{stripped: string_split(model_output, 'Answer:')[-1]}} AS old_answer
    FROM ask_log
)
SELECT ask_id, answer, old_answer, answer IS DISTINCT FROM old_answer AS changed,
  len(list_intersect({{terms: answer}}, {{terms: old_answer}}))
    / nullif(len(list_distinct({{terms: answer}} || {{terms: old_answer}})), 0) AS overlap
FROM (SELECT ask_id, {{generated_answer}} AS answer FROM prompts) JOIN logged USING (ask_id)
