WITH chunk_terms AS (
    SELECT chunk_id, {{terms: {{titled_text}}}} AS terms FROM (SELECT DISTINCT * FROM wiki_chunks)
), corpus AS (
    SELECT count(*) AS chunks, avg(len(terms)) AS mean_length FROM chunk_terms
), postings AS (
    SELECT chunk_id, length, term, count(*)::DOUBLE AS f, count(*) OVER (PARTITION BY term) AS n
    FROM (SELECT chunk_id, len(terms) AS length, unnest(terms) AS term FROM chunk_terms)
    GROUP BY chunk_id, length, term
), question_terms AS (
    SELECT DISTINCT question_id, unnest({{terms: question}}) AS term FROM questions
)
SELECT question_id, chunk_id, sum(
    ln(1 + (chunks - n + 0.5) / (n + 0.5))
    * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))
) AS score
FROM question_terms JOIN postings USING (term), corpus
GROUP BY question_id, chunk_id
