coalesce(title, '') || chr(10) || coalesce(chunk_text, '')
