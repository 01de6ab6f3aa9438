import numpy as np
import pytest

from tests.awkward import generate_edge_case_wiki
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    run_sql,
    collect_sorted_tuples,
    write_inputs,
)
from wikiloom.operators import tiles
from wikiloom.operators.vector_search import find_nearest
from wikiloom.plans.answer import answer
from wikiloom.queries import all_queries, plain_sql
from wikiloom.settings import AnswerConfig, ModelConfig, Settings

QUESTIONS_SCHEMA = "question_id long, question string, embedding array<float>"
CORPUS_SCHEMA = "chunk_id string, embedding array<float>"
CHUNKS_SCHEMA = "chunk_id string, document_id string, title string, chunk_text string"
TILED_QUERIES = (
    *("cosine_scores", "filtered_search", "top_k_documents"),
    *("diverse_top_k", "hybrid_search", "switch_encoder"),
)


def test_hits_are_ranked_by_cosine_then_by_id(spark):
    vectors = [
        ("e", [-1, 0]),
        ("d", [0, 1]),
        ("c", [3, 4]),
        ("b", [5, 0]),
        ("a", [1, 0]),
    ]
    questions = create_df(
        spark, QUESTIONS_SCHEMA, [(1, None, [2, 0]), (2, None, [0, 0]), (3, None, [1])]
    )
    assert collect_sorted_tuples(
        find_nearest(questions, create_df(spark, CORPUS_SCHEMA, vectors), 9, 2)
    ) == [
        (1, 1, "a", 1.0),
        (1, 2, "b", 1.0),
        (1, 3, "c", 0.6),
        (1, 4, "d", 0.0),
        (1, 5, "e", -1.0),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_ties_among_many_vectors_are_broken_by_lowest_id(spark, partitions):
    collinear_vectors = spark.range(0, 30_000, 1, partitions).selectExpr(
        "string(30000 - id) AS chunk_id",
        "array(float(id + 1), float(3 * id + 3)) AS embedding",
    )
    hits = find_nearest(
        create_df(spark, QUESTIONS_SCHEMA, [(1, None, [2, 1])]), collinear_vectors, 3, 2
    )
    assert collect_sorted_tuples(hits, "rank", "chunk_id") == [
        (1, "1"),
        (2, "10"),
        (3, "100"),
    ]


@pytest.mark.parametrize("one_per", [None, "document_id"])
def test_ranking_resolves_score_differences_below_float32_precision(spark, one_per):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=64) + 1e-6 * rng.normal(size=(3000, 64))).astype("f4")
    query_vectors = rng.normal(size=(3, 64)).astype("f4")
    corpus = [
        (f"{n:04}", vector, str(n % 70)) for n, vector in enumerate(vectors.tolist())
    ]
    hits = find_nearest(
        create_df(
            spark,
            QUESTIONS_SCHEMA,
            [(n, None, vector) for n, vector in enumerate(query_vectors.tolist())],
        ),
        create_df(spark, f"{CORPUS_SCHEMA}, document_id string", corpus).coalesce(1),
        *(5, 64, ["document_id"], one_per),
    )
    expected = []
    for question_id, question in enumerate(query_vectors.astype("f8")):
        scores = [
            question @ v / np.linalg.norm(question) / np.linalg.norm(v)
            for _, v, _ in corpus
        ]
        top_chunk_by_group = {}
        for row in np.argsort(-np.round(scores, 9), kind="stable"):
            top_chunk_by_group.setdefault(
                corpus[row][2] if one_per else row, corpus[row][0]
            )
        expected += [
            (question_id, rank, id_)
            for rank, id_ in enumerate(top_chunk_by_group.values(), 1)
        ][:5]
    assert collect_sorted_tuples(hits, "question_id", "rank", "chunk_id") == expected


@pytest.mark.parametrize("name", TILED_QUERIES)
def test_results_match_sql_when_questions_exceed_broadcast_limit(
    spark, tmp_path, set_conf, monkeypatch, name
):
    set_conf(tiles.TILE_BYTES_SETTING, 4000)
    monkeypatch.delattr(tiles, "_scan_with_broadcast")
    input_dir = write_inputs(tmp_path, **generate_edge_case_wiki(seed=1))
    result = all_queries()[name](spark, input_dir)
    assert_same_rows(
        collect_dicts(result), run_sql(input_dir, plain_sql.render_statement(name))
    )


@pytest.mark.parametrize("one_per", [None, "document_id"])
def test_task_returns_only_its_top_k_hits(spark, monkeypatch, one_per):
    tile_results = []
    original_score_in_tiles = tiles.score_in_tiles

    def spy_score_in_tiles(*args):
        tile_results.append(original_score_in_tiles(*args))
        return tile_results[-1]

    monkeypatch.setattr(tiles, "score_in_tiles", spy_score_in_tiles)
    corpus = spark.range(0, 45_000, 1, 1).selectExpr(
        "string(id) AS chunk_id",
        "array(1F, float((45000 - id) / 100)) AS embedding",
        "string(id div 15000) AS document_id",
    )
    question = create_df(spark, QUESTIONS_SCHEMA, [(1, None, [1, 0])])
    find_nearest(question, corpus, 2, 2, ["document_id"], one_per)
    assert collect_sorted_tuples(tile_results[0], "chunk_id") == [
        ("29999" if one_per else "44998",),
        ("44999",),
    ]


@pytest.mark.parametrize(
    ("answering", "prompt"),
    [
        (
            AnswerConfig(2),
            "Context:\nTitle: A\nContent: x y\n\nTitle: \nContent: z\n\n",
        ),
        (AnswerConfig(1), "Context:\nTitle: A\nContent: x y\n\n"),
        (AnswerConfig(2, 8, keep_question=True), "Context:\nTitle: A\nContent: x\n\n"),
        (AnswerConfig(2, 2, keep_question=True), "Context:\n\n\n"),
    ],
)
def test_prompt_respects_answer_config(spark, answering, prompt):
    questions = create_df(spark, QUESTIONS_SCHEMA, [(1, "Why?", [1, 0])])
    corpus = create_df(spark, CORPUS_SCHEMA, [("b", [1, 1]), ("a", [1, 0])])
    chunk_rows = [("a", "1", "A", "x y"), ("b", "1", None, "z")]
    chunks = create_df(spark, CHUNKS_SCHEMA, chunk_rows)
    settings = Settings(models=ModelConfig(dimension=2), answering=answering)
    (row,) = collect_dicts(answer(questions, corpus, chunks, settings))
    assert row["prompt"] == f"{prompt}Question: Why?\nAnswer:"
    assert (row["sources"], row["truncated"]) == ("1", answering.keep_question)
