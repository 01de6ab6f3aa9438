WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT question_id, chunk_id, score, embedding::DOUBLE[] AS embedding
    FROM (SELECT * FROM ({{cosines}}) QUALIFY {{rank}} <= 20) JOIN ({{last_vectors}}) USING (chunk_id)
), picks AS (
    (
        SELECT question_id, 1::BIGINT AS rank, chunk_id, score, 0.5 * score AS gain,
            [chunk_id] AS picked, [embedding] AS vectors
        FROM candidates
        QUALIFY row_number() OVER (
            PARTITION BY question_id ORDER BY round(0.5 * score, 9) DESC, chunk_id
        ) = 1
    )
    UNION ALL
    (
        SELECT * FROM (
            SELECT question_id, rank + 1, c.chunk_id, c.score,
                0.5 * c.score - 0.5 * list_max(
                    list_transform(vectors, lambda v: list_cosine_similarity(v, c.embedding))
                ) AS next_gain,
                list_append(picked, c.chunk_id), list_append(vectors, c.embedding)
            FROM picks JOIN candidates AS c USING (question_id)
            WHERE rank < 5 AND NOT list_contains(picked, c.chunk_id)
        )
        QUALIFY row_number() OVER (
            PARTITION BY question_id ORDER BY round(next_gain, 9) DESC, chunk_id
        ) = 1
    )
)
SELECT question_id, rank, chunk_id, score, gain FROM picks
