from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array

from tests.llm.support import EDGE_CASE_TEXTS, clean_text, documents, split_words
from tests.support import collect_dicts, get_physical_plan, collect_sorted_tuples
from wikiloom.llm import quality, queries
from wikiloom.llm.label_model import BAD, LabelModel

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 50 or 100 * num_repeated_words > 50 * len(words),
    )


def test_quality_metrics_match_reference(spark):
    rng = np.random.default_rng(0)
    random_texts = [
        "".join(rng.choice(list("ab#é  \n\r"), 25 * size)) for size in range(40)
    ]
    numbers = [str(n) for n in range(45)]
    half_repeated = " ".join(numbers + numbers[:15])
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x y",
        "z x y",
        "z",
        clean_text(0, 5),
        half_repeated,
    ]
    assessed_df = quality.assess_quality(documents(spark, texts).coalesce(2))
    expected = [(n, *reference_quality_metrics(text)) for n, text in enumerate(texts)]
    assert collect_sorted_tuples(assessed_df, "doc_id", *METRIC_COLUMNS) == expected


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    accuracy_draws, coverage_draws = rng.random((2, 40_000, 5))
    votes = (
        true_labels
        * np.where(accuracy_draws < accuracies, 1, -1)
        * (coverage_draws < 0.6)
    )
    model = LabelModel.from_patterns(
        "abcde", *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)


def test_filter_tolerates_single_bad_vote_but_drops_low_quality_documents(spark):
    # The low-quality texts are synthetic test data.
    prose = clean_text(99)
    bad_texts = [
        prose.replace(" ", " | "),
        prose.replace(" ", "$$$ "),
        prose.upper().replace(" ", "!! "),
    ]
    good_texts = [prose.replace(".", ""), *map(clean_text, range(30))]
    docs = documents(
        spark, [*good_texts, *bad_texts, clean_text(0, 4), prose * 3, None]
    )
    votes = quality.compute_rule_votes(quality.compute_signals("text"))
    assert (
        BAD
        in collect_sorted_tuples(
            docs.filter("doc_id = 0").select(array(*votes.values()))
        )[0][0]
    )
    filtered_df = quality.filter_by_quality(docs)
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        documents(spark, good_texts)
    ) and "Exchange" not in get_physical_plan(filtered_df)
    assert collect_sorted_tuples(
        quality.assess_quality(docs).filter("kept"), "doc_id"
    ) == collect_sorted_tuples(filtered_df, "doc_id")


@pytest.mark.parametrize(("separator", "kept"), [(" ", 20), ("### ", 0)])
def test_single_class_corpus_is_entirely_kept_or_dropped(spark, separator, kept):
    texts = [clean_text(seed).replace(" ", separator) for seed in range(20)]
    assert quality.filter_by_quality(documents(spark, texts)).count() == kept


def test_predictions_agree_with_held_out_labels(spark, small):
    labels_df = spark.read.parquet(f"{small}/labels.parquet")
    rows = collect_dicts(
        queries.quality_verdicts(spark, small)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    for label in (0, 1):
        assert (
            np.mean([row["kept"] == label for row in rows if row["quality"] == label])
            > 0.97
        )
