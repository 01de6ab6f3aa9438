import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.llm.support import EDGE_CASE_TEXTS, DOCUMENTS_SCHEMA, documents, split_words
from tests.support import (
    collect_dicts,
    create_df,
    get_physical_plan,
    collect_sorted_tuples,
)
from wikiloom.llm.mixing import (
    _OFFSET_STEPS,
    MixtureConfig,
    mix_sources,
    weights_by_name,
    plan_mixture,
    cyclic_weights,
)
from wikiloom.llm.rows import row_key, replicate_rows, with_rank
from wikiloom.sources.scratch import stage

ROUND_ROBIN_MIXTURE = MixtureConfig(cyclic_weights((5, 2, 1)))


def test_ranks_skewed_group_across_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(900).selectExpr("id", "if(id < 700, NULL, id % 2) AS `group`")
    ranked_df = with_rank(df, col("group"), ["id"], "rank")
    expected = [(n, n if n < 700 else (n - 700) // 2) for n in range(900)]
    assert (
        collect_sorted_tuples(ranked_df, "id", "rank") == expected
        and len(ranked_df.inputFiles()) > 4
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # With sources sorted by code point, the weights are 5, 2, 1 and 5. "a" exceeds its cap only
    # after the excess from "Z" is redistributed.
    sizes = {"é": 430, None: 500, "a": 60, "Z": 10}
    docs = documents(spark, ["w " * size for size in sizes.values()], tuple(sizes))
    targets = dict(
        collect_sorted_tuples(
            plan_mixture(docs, ROUND_ROBIN_MIXTURE), "source", "target"
        )
    )
    assert targets == pytest.approx(
        {"Z": 30, "a": 180, "é": 790 / 6, None: 790 * 5 / 6}
    )


def test_sampled_size_is_within_one_document_of_source_target(spark):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("w " * int(rng.lognormvariate(3, 1.2)) for _ in range(900)),
    ]
    docs = documents(spark, texts, ("hot", "hot", "hot", "a", "b", None, "c"))
    plan_df = plan_mixture(docs, ROUND_ROBIN_MIXTURE)
    rows = collect_dicts(plan_df)
    for source in {row["source"] for row in rows}:
        source_rows = [row for row in rows if row["source"] == source]
        sizes, target = [
            len(split_words(texts[row["doc_id"]])) for row in source_rows
        ], source_rows[0]["target"]
        assert [(row["size"], row["source_size"]) for row in source_rows] == [
            (n, sum(sizes)) for n in sizes
        ]
        assert abs(sum(row["taken"] for row in source_rows) - target) < max(sizes)
        expected_copies = target / sum(sizes)
        assert {row["copies"] for row in source_rows} <= {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
    mixed_df = mix_sources(docs.repartition(5), ROUND_ROBIN_MIXTURE)
    input_rows = collect_sorted_tuples(docs)
    assert Counter(collect_sorted_tuples(mixed_df)) == Counter(
        {input_rows[r["doc_id"]]: r["copies"] for r in rows}
    )


def test_counts_duplicate_rows_and_uses_default_weight_for_unlisted_sources(spark):
    rows = [(1, "w", None, "kept", None)] * 2 + [(None, "w", None, "kept", None)]
    excluded_rows = [
        (2, "w " * 50, None, "other", None),
        (3, None, None, "blank", None),
    ]
    config = MixtureConfig(weights_by_name({"kept": 1, "blank": 1}), max_epochs=2)
    mixed_df = mix_sources(
        create_df(spark, DOCUMENTS_SCHEMA, rows + excluded_rows), config
    )
    assert Counter(collect_sorted_tuples(mixed_df)) == Counter(rows * 2)


def test_replicate_rows_shuffles_documents_only_once(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = stage(documents(spark, ["a", "b"]))
    replicated_df = replicate_rows(
        docs, stage(docs.select(row_key(docs).alias("key"), lit(2).alias("copies")))
    )
    assert (
        len(replicated_df.collect()) == 4
        and get_physical_plan(replicated_df).count("Exchange") == 2
    )


def test_copy_counts_match_systematic_sampling_reference(spark):
    rng = Random(3)
    docs = documents(
        spark, ["w " * rng.randint(0, 30) for _ in range(300)], tuple("abbc")
    )
    seed = lit(ROUND_ROBIN_MIXTURE.seed)
    hash_columns = {"tie": xxhash64("doc_id", seed), "offset": xxhash64("source", seed)}
    rows = collect_dicts(
        plan_mixture(docs, ROUND_ROBIN_MIXTURE).withColumns(hash_columns)
    )
    running_totals = {
        row["source"]: row["offset"] % _OFFSET_STEPS / _OFFSET_STEPS for row in rows
    }
    for row in sorted(rows, key=lambda row: (-row["size"], row["tie"])):
        previous_total = running_totals[row["source"]]
        running_totals[row["source"]] += row["target"] / row["source_size"]
        assert row["copies"] == math.floor(running_totals[row["source"]]) - math.floor(
            previous_total
        )
    assert {row["copies"] for row in rows} == {0, 1, 2, 3}
