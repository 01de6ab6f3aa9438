(E'Context:\n' || _INPUT_ || E'\n\nQuestion: ' || coalesce(question, '') || E'\nAnswer:')
