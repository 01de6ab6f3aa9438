"""Tests for merging loads by key into parent and child tables with inferred schemas."""

import json
from random import Random

import pytest
from pyspark.sql.functions import parse_json

from tests.support import create_df, get_physical_plan, collect_sorted_tuples
from wikiloom.operators.evolution import SchemaConflict
from wikiloom.operators.typed_tables import ROW_PATH, TooManyPathsError, cells
from wikiloom.plans.resource_merges import (
    RECORD_KEY,
    merge_records,
    read_merged_records,
    read_merged_tables,
    release_quarantined,
)
from wikiloom.settings import SchemaDriftPolicy
from wikiloom.sources.store import Store

HOLD_ALL = SchemaDriftPolicy("hold", "hold", "hold")


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that merges (key, record) pairs, reopening the store on every call."""

    def merge_and_read(*pairs, **options):
        rows = [
            (n, key, "A", value and json.dumps(value))
            for n, (key, value) in enumerate(pairs)
        ]
        raw_df = create_df(
            spark, "n long, record_key string, space_key string, text string", rows
        )
        records_df = raw_df.withColumn("record", parse_json("text"))
        merge_records(Store(spark, tmp_path), {"things": records_df}, ["n"], **options)
        return read_merged_tables(Store(spark, tmp_path), "things")

    return merge_and_read


def values(tables):
    """Collect a (table, key, path, column, value) tuple for every non-null cell."""
    return {
        (table, key, path, column, value)
        for table, df in tables.items()
        for key, path, column, *typed_values in collect_sorted_tuples(
            cells(df, RECORD_KEY, ROW_PATH)
        )
        for value in typed_values
        if value is not None
    }


def test_upsert_replaces_all_child_rows_of_matching_keys_only(load):
    nested = {"parts": [{"tags": ["x", "y"]}, {"tags": ["z"]}]}
    load(
        *((key, nested) for key in ("shorter", "bare", "deleted")),
        ("kept", {"parts": [7]}),
    )
    merged_tables = load(
        ("shorter", {"parts": [{"tags": ["w"]}]}), ("bare", {"n": 1}), ("deleted", None)
    )
    assert values(merged_tables) == {
        ("things", "bare", "", "n", 1),
        ("things__parts", "kept", "/0", "value", 7),
        ("things__parts__tags", "shorter", "/0/0", "value", "w"),
    }
    assert collect_sorted_tuples(merged_tables["things"], RECORD_KEY) == [
        ("bare",),
        ("kept",),
        ("shorter",),
    ]


def test_column_names_and_types_are_stable_across_loads(load):
    initial_dtypes = load(
        ("old", {"n": 1, "a": "small", "A": "capital", "p": {"q": 1}})
    )["things"].dtypes
    conflicting_record = {
        "n": "text",
        "a_2": "rival",
        "N": True,
        "p__q": 2,
        "_record_key": "own",
    }
    merged_df = load(("x", conflicting_record), ("y", conflicting_record))["things"]
    assert merged_df.dtypes[: len(initial_dtypes)] == initial_dtypes
    assert collect_sorted_tuples(
        merged_df, RECORD_KEY, "n", "n__v_string", "a_2", "a_2_2", "p__q", "p__q_2"
    )[:2] == [
        ("old", 1, None, "small", None, 1, None),
        ("x", None, "text", None, "rival", None, 2),
    ]


def test_successive_loads_keep_latest_record_per_key(load):
    rng, latest_records = Random(2), {}

    def generate_record(depth):
        record = {key: rng.randrange(100) for key in rng.sample("abcd", 2)}
        if depth and rng.random() < 0.7:
            record["list"] = [
                generate_record(depth - 1) for _ in range(rng.randrange(3))
            ]
        return record

    def flatten(table, key, path, record):
        for index, element in enumerate(record.get("list", ())):
            yield from flatten(f"{table}__list", key, f"{path}/{index}", element)
        yield from (
            (table, key, path, *cell) for cell in record.items() if cell[0] != "list"
        )

    for depth in (0, 2, 1):
        keys = rng.choices("0123456789/ ", k=12)
        pairs = [
            (key, generate_record(depth) if rng.random() < 0.8 else None)
            for key in keys
        ]
        latest_records |= pairs
        expected = {
            c
            for k, r in latest_records.items()
            if r
            for c in flatten("things", k, "", r)
        }
        assert values(load(*pairs)) == expected
    assert values(load(*pairs)) == values(load()) == expected


def test_parent_and_child_tables_join_without_shuffle(load, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    merged_tables = load(*((str(n), {"n": n, "list": [n, n]}) for n in range(20)))
    joined_df = (
        merged_tables["things"]
        .join(merged_tables["things__list"], RECORD_KEY)
        .select("n", "value")
    )
    assert collect_sorted_tuples(joined_df) == [
        (n, n) for n in range(20) for _ in range(2)
    ]
    assert "Exchange" not in get_physical_plan(joined_df)


def test_rejected_load_changes_nothing_and_null_key_records_are_retained(
    spark, load, tmp_path
):
    before = values(load(("1", {"a": 1, "b": 2}), (None, {"lost": 1}), max_places=3))
    with pytest.raises(TooManyPathsError, match="grown beyond 3"):
        load(("1", {"c": 1, "d": 2}), max_places=3)
    store = Store(spark, tmp_path)
    assert values(read_merged_tables(store, "things")) == before
    assert collect_sorted_tuples(store.read("unkeyed_things")) == [
        ("A", 1, '{"lost":1}')
    ]


def test_schema_drift_quarantines_records_with_reasons_without_altering_tables(
    spark, load, tmp_path
):
    baseline_record = {"n": 1, "parts": [{"tag": "x"}]}
    before = load(("typed", baseline_record), policy=HOLD_ALL)
    after = load(
        ("fits", {"n": 2, "null": None, "empty": {}}),
        (
            "typed",
            {"n": "one", "parts": [{"tag": 1}, {"tag": 2}, {"tag": "y", "size": 0.5}]},
        ),
        ("deep", {"a": {"b": {"c": {"d": {"e": {"f": [[True]]}}}}}}),
        ("ids", {"by_id": {str(n): n for n in range(50)}}),
        policy=HOLD_ALL,
        max_places=10,
    )
    assert [df.dtypes for df in after.values()] == [df.dtypes for df in before.values()]
    assert values(after) == values(before) | {("things", "fits", "", "n", 2)}
    store = Store(spark, tmp_path)
    assert collect_sorted_tuples(store.read("held_things"), RECORD_KEY) == [
        ("deep",),
        ("ids",),
        ("typed",),
    ]
    assert set(collect_sorted_tuples(store.read("drift_things").drop("action"))) == {
        ("typed", "things", "n", "string", "new_type", 1),
        ("typed", "things__parts", "tag", "bigint", "new_type", 2),
        ("typed", "things__parts", "size", "double", "new_column", 1),
        ("deep", "things__a__b__c__d__e__f__value", "value", "boolean", "new_table", 1),
        *(
            ("ids", "things", f"by_id__{n}", "bigint", "new_column", 1)
            for n in range(50)
        ),
    }


def test_releasing_quarantined_records_preserves_later_updates_and_deletes(
    spark, load, tmp_path
):
    def release_and_collect(**options):
        store = Store(spark, tmp_path)
        release_quarantined(store, ["things", "never_loaded"], **options)
        quarantined_df = store.read("held_things")
        drift_df = store.read("drift_things").filter("action = 'hold'")
        assert collect_sorted_tuples(
            quarantined_df, RECORD_KEY
        ) == collect_sorted_tuples(drift_df, RECORD_KEY)
        return {
            (key, *cell)
            for _, key, _, *cell in values(read_merged_tables(store, "things"))
        }

    load(*((key, {"n": 1}) for key in ("mended", "deleted", "retyped")))
    drifted_records = [(key, {"n": 2.0}) for key in ("mended", "deleted", "retyped")]
    load(*drifted_records, ("wider", {"m": 4}), policy=HOLD_ALL)
    load(("mended", {"n": 3}), ("deleted", None), policy=HOLD_ALL)
    common_cells = {("mended", "n", 3), ("wider", "m", 4)}
    assert release_and_collect(
        policy=SchemaDriftPolicy(new_type="hold")
    ) == common_cells | {("retyped", "n", 1)}
    assert release_and_collect() == common_cells | {("retyped", "n__v_double", 2.0)}
    assert Store(spark, tmp_path).count("held_things") == 0


def test_rejected_schema_drift_fails_entire_load_and_reports_location(
    spark, load, tmp_path
):
    before = values(load(("1", {"n": 1})))
    policy = SchemaDriftPolicy("refuse", "hold")
    with pytest.raises(
        SchemaConflict, match="new_table things__list.value bigint of record 3"
    ):
        load(("1", {"n": 5}), ("2", {"m": 1}), ("3", {"list": [1]}), policy=policy)
    store = Store(spark, tmp_path)
    assert (
        values(read_merged_tables(store, "things")) == before
        and "held_things" not in store
    )
    with pytest.raises(ValueError, match="accept, hold and refuse"):
        SchemaDriftPolicy(new_type="drop")


def test_records_from_multiple_loads_round_trip_without_shuffle(spark, load, tmp_path):
    lossless_records = {
        "lists": {
            "v": [[1, 2.0], None, "[x]", {"value": 1, "v": [True]}],
            "n": list(range(12)),
        },
        "object": {
            "v": {"a": {"b": 'é"\n]'}},
            "v__a__b": 2**63 - 1,
            "V": "",
            "row": -1e-300,
        },
        "keys": {
            "": 1,
            "a.b": {'"`': False},
            "_row_path": "own",
            "value": 0,
            "v": "text",
        },
    }
    lossy_record = {
        "n": [{"value": 1}, {}],
        "v": [],
        "row": None,
        "at": "2024-06-03T01:00:00.5+02:00",
    }
    load(*lossless_records.items(), ("loose", lossless_records["lists"]))
    load(("loose", lossy_record), ("bare", {"v": {"a": None}}))
    expected = lossless_records | {
        "loose": {"n": [1, None], "at": "2024-06-02T23:00:00.500000Z"},
        "bare": {},
    }
    records_df = read_merged_records(Store(spark, tmp_path), "things")
    actual = {
        key: json.dumps(json.loads(payload))
        for key, _, payload in collect_sorted_tuples(records_df)
    }
    assert actual == {
        key: json.dumps(record, sort_keys=True) for key, record in expected.items()
    }
    assert "Exchange" not in get_physical_plan(records_df)
    with pytest.raises(LookupError, match="no merged resource"):
        read_merged_records(Store(spark, tmp_path), "others")
