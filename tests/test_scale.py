"""Tests for the query plan properties needed to scale to large and skewed tables."""

import random
import re

import pytest
from pyspark.sql.functions import desc

from tests.support import at, create_df, get_physical_plan, collect_sorted_tuples
from wikiloom.operators.relational import (
    as_of_join,
    sample_deterministically,
    lookup_join,
    top_n_per_key,
)
from wikiloom.queries import loading, search


def test_skew_join_splits_hot_key_even_with_aggregated_lookup_table(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    set_conf("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(hex(id))"
    )
    lookup_df = spark.range(120_000).selectExpr("id % 60000 AS key").distinct()
    joined_df = lookup_join(skewed_df, lookup_df, "key")
    assert joined_df.toArrow().num_rows == 60_000 and "skew=true" in get_physical_plan(
        joined_df
    )


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id", "id % 2 AS key")
    plan = get_physical_plan(top_n_per_key(df, ["key"], [desc("id")], 3))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_search_scans_vectors_once_and_prunes_text_column(spark, tiny):
    plan = get_physical_plan(search.top_k_documents(spark, tiny))
    assert (
        len(re.findall(r"FileScan[^\n]*embedding#", plan)) == 1
        and "chunk_text" not in plan
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "12k"])
def test_exact_search_does_not_shuffle_embeddings(
    spark, small, set_conf, capsys, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    search.top_k_chunks(spark, small).explain("formatted")
    exchange_inputs = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "embedding#" in columns for columns in exchange_inputs
    )


def test_landed_page_reports_prune_body_column(spark, tiny):
    for report in (loading.page_moves, loading.page_change_feed):
        assert "body" not in get_physical_plan(report(spark, tiny))


def test_as_of_join_matches_brute_force_reference(spark):
    rng = random.Random(0)

    def generate_key_and_time():
        return rng.choice(["hot", "hot", "rare", None]), at(
            minutes=rng.randint(-400, 400)
        )

    events = [(*generate_key_and_time(), rng.randint(0, 3)) for _ in range(25)] + [
        ("hot", None, 9)
    ]
    rows = [(n, *generate_key_and_time()) for n in range(300)]
    rows += [(300 + n, key, time) for n, (key, time, _) in enumerate(events)]

    def get_event_as_of(key, time):
        candidates = [
            e[1:]
            for e in events
            if key and time and e[0] == key and e[1] and e[1] <= time
        ]
        return (
            dict(zip(("time", "value"), max(candidates), strict=True))
            if candidates
            else None
        )

    joined_df = as_of_join(
        create_df(spark, "n long, key string, time timestamp", rows),
        create_df(spark, "key string, time timestamp, value long", events),
        *("key", "time", "value"),
    )
    assert collect_sorted_tuples(joined_df, "n", "event") == [
        (n, get_event_as_of(key, time)) for n, key, time in rows
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted_tuples(
            sample_deterministically(spark.range(0, 10_000, 1, n), "id", 100, 10_000)
        )
        for n in (1, 5)
    ]
    assert samples[0] == samples[1] and 60 <= len(samples[0]) <= 200
