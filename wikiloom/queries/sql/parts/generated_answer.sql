{{stripped: string_split(
    prompt || ' ' || regexp_extract(prompt, '\nContent: ([^\n]*)', 1)[:200], 'Answer:'
)[-1]}}
