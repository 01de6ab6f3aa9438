CASE WHEN len({{words: {{prompt: context}}}}) > 1024
    THEN array_to_string({{spaced_words: {{prompt: context}}}}[:1024], '')
    ELSE {{prompt: context}} END
