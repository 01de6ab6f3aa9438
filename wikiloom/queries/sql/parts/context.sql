coalesce(string_agg(
    'Title: ' || coalesce(title, '') || E'\nContent: ' || coalesce(chunk_text, ''),
    E'\n\n' ORDER BY _INPUT_
) FILTER (_INPUT_ IS NOT NULL), '')
