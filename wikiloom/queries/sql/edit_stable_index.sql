WITH RECURSIVE kept AS (
    FROM ({{landed}})
    QUALIFY row_number() OVER (PARTITION BY id, load_id ORDER BY version DESC, record_id DESC) = 1
), states AS MATERIALIZED (
    SELECT id, load_id, coalesce(title, '') AS title, {{words: content}} AS words,
        row_number() OVER (PARTITION BY id ORDER BY load_id DESC) AS age
    FROM ({{with_plain_text: kept}})
), marks AS MATERIALIZED (
    SELECT id, age, place, md5(string_agg(word, ' ') OVER (
        PARTITION BY id, age ORDER BY place ROWS 3 PRECEDING
    )) AS mark
    FROM (SELECT id, age, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM states)
), starts AS (
    SELECT id, age, len(words) AS total, 0::BIGINT AS done FROM states WHERE len(words) > 0
    UNION ALL
    SELECT id, age, total, first(place ORDER BY mark, place)
    FROM starts JOIN marks USING (id, age)
    WHERE total - done > 200 AND place - done BETWEEN 50 AND 200
    GROUP BY id, age, total
), chunks AS MATERIALIZED (
    SELECT id, age, load_id, title, row_number() OVER in_page - 1 AS chunk_index,
        array_to_string(words[done + 1:lead(done, 1, total) OVER in_page], ' ') AS chunk_text
    FROM starts JOIN states USING (id, age)
    WINDOW in_page AS (PARTITION BY id, age ORDER BY done)
), unbroken AS (
    -- The states, back from the latest, that all have this title and this text.
    FROM (SELECT DISTINCT id, title, chunk_text, age, load_id FROM chunks)
    QUALIFY age = row_number() OVER (PARTITION BY id, title, chunk_text ORDER BY age)
)
SELECT id AS document_id, chunk_index, chunk_text, {{encoded: {{titled_text}}}} AS embedding,
    embedded_load
FROM chunks
JOIN (SELECT id, title, chunk_text, min(load_id) AS embedded_load FROM unbroken GROUP BY ALL)
    USING (id, title, chunk_text)
WHERE age = 1
