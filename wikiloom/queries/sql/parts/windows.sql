SELECT * EXCLUDE (all_words, own_words),
    array_to_string(own_words, ' ') AS chunk_text, len(own_words) AS word_count
FROM (
    SELECT *, all_words[160 * chunk_index + 1:160 * chunk_index + 200] AS own_words
    FROM (
        SELECT *, unnest(range(len(all_words) // 160 + 1)) AS chunk_index
        FROM (SELECT * EXCLUDE (content), {{words: content}} AS all_words FROM _INPUT_)
    )
)
WHERE len(own_words) > CASE WHEN chunk_index = 0 THEN 0 ELSE 40 END
