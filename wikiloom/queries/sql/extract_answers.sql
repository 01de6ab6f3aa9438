SELECT ask_id, coalesce(len(pieces) - 1, 0) AS markers, {{stripped: pieces[-1]}} AS answer
FROM (SELECT DISTINCT ask_id, string_split(model_output, 'Answer:') AS pieces FROM ask_log)
