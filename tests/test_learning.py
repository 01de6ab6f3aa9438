import pytest
from pyspark.sql.functions import col

from tests.support import create_df, create_input_df, collect_sorted_tuples
from wikiloom.operators import reranking
from wikiloom.plans import learning
from wikiloom.sources.store import Store

PAGES_SCHEMA = "id string, title string, content string, labels array<string>"
TRAINING_PAGES = [(f"f{n}", None, f"bread butter {n}", ["food"]) for n in range(5)]
TRAINING_PAGES += [
    (f"t{n}", "Tools", f"hammer nail {n}", ["tools", ""]) for n in range(3)
]


def test_page_labels_do_not_leak_into_own_suggestion(spark):
    confidences = []
    for own_labels in (["food"], ["tools", "tools"], []):
        pages_df = create_df(
            spark,
            PAGES_SCHEMA,
            [*TRAINING_PAGES, ("probe", None, "hammer unique", own_labels)],
        )
        suggestions_df = learning.train_labeller(Store(spark), pages_df).filter(
            "id = 'probe'"
        )
        ((is_labelled, suggestion, confidence),) = collect_sorted_tuples(
            suggestions_df.drop("id")
        )
        assert (is_labelled, suggestion) == (bool(own_labels), "tools")
        confidences.append(confidence)
    assert confidences == pytest.approx([confidences[-1]] * 3)


def test_saved_model_labels_new_pages(spark, tmp_path):
    learning.train_labeller(
        Store(spark, tmp_path), create_df(spark, PAGES_SCHEMA, TRAINING_PAGES)
    )
    new_pages = [
        ("1", "Nail", "HAMMER, unseen", []),
        ("2", None, "butter", []),
        ("3", None, "", []),
    ]
    labelled_df = learning.label_new_pages(
        Store(spark, tmp_path), create_df(spark, PAGES_SCHEMA, new_pages)
    )
    assert collect_sorted_tuples(labelled_df, "id", "suggestion") == [
        ("1", "tools"),
        ("2", "food"),
        ("3", "food"),
    ]


def test_suggestion_is_null_without_training_labels(spark):
    pages_df = create_df(spark, PAGES_SCHEMA, [("1", "Title", "text", ["", None])])
    assert collect_sorted_tuples(learning.train_labeller(Store(spark), pages_df)) == [
        ("1", False, None, None)
    ]


def test_reranker_avoids_label_leakage_and_saved_model_is_reusable(spark, tmp_path):
    hits = [
        {
            "ask_id": ask_id,
            "hit_rank": rank,
            "chunk_id": "c",
            "score": float(rank == 1 + ask_id % 3),
        }
        for ask_id in range(60)
        for rank in (1, 2, 3)
    ]
    rated_df = create_input_df(spark, "ask_hits", hits).withColumn(
        "helpful", col("score") > 0
    )
    empty_dfs = (
        create_input_df(spark, name, [])
        for name in ("ask_log", "wiki_chunks", "chunk_embeddings")
    )
    features_df = reranking.build_hit_features(rated_df, *empty_dfs, 64)
    flipped_df = features_df.withColumn(
        "helpful", col("helpful") != (col("ask_id") == 2)
    )

    def collect_target_hits(reranked_df):
        return collect_sorted_tuples(
            reranked_df.filter("ask_id = 2"), "hit_rank", "probability", "new_rank"
        )

    baseline_hits = collect_target_hits(
        learning.train_reranker(Store(spark, tmp_path), features_df)
    )
    flipped_hits = collect_target_hits(
        learning.train_reranker(Store(spark), flipped_df)
    )
    assert [row[1] for row in flipped_hits] == pytest.approx(
        [row[1] for row in baseline_hits]
    )
    saved_model_hits = collect_target_hits(
        learning.rerank_new_hits(Store(spark, tmp_path), features_df)
    )
    assert baseline_hits[2][2] == saved_model_hits[2][2] == 1
