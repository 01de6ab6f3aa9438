"""Tests for inferring typed tables from JSON records."""

import json
from dataclasses import replace
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql.functions import col, parse_json

from tests.support import (
    collect_dicts,
    create_df,
    create_input_df,
    get_physical_plan,
    collect_sorted_tuples,
)
from wikiloom.functions.instants import parse_rfc_3339
from wikiloom.operators.typed_tables import (
    TooManyPathsError,
    cells,
    infer_table_shapes,
    build_typed_rows,
)
from wikiloom.plans.resources import load_resources, read_resource_tables
from wikiloom.settings import ApiResource, WikiSource
from wikiloom.sources.store import Store
from wikiloom.sources.wiki import SavedResponses

SOURCE = WikiSource(resources=(ApiResource("things"),))


def parse_json_records(spark, *json_strings):
    df = create_df(
        spark,
        "_row_path string, text string",
        [(str(i), text) for i, text in enumerate(json_strings)],
    )
    return df.select("_row_path", parse_json("text").alias("record"))


def load(store, *json_strings, source=SOURCE):
    body = f'{{"results": [{", ".join(json_strings)}]}}'
    response = {
        "response_id": 0,
        "space_key": "A",
        "start_offset": 0,
        "http_status": 200,
        "body": body,
    }
    client = SavedResponses(create_input_df(store.spark, "api_responses", [response]))
    load_resources(
        store, source, client, create_df(store.spark, "space_key string", [("A",)])
    )
    return read_resource_tables(Store(store.spark, store.root))


def values(df):
    """Return the row path, column name and value of every cell."""
    cell_rows = collect_sorted_tuples(cells(df, "_row_path"))
    return [
        (path, name, *(v for v in typed_values if v is not None))
        for path, name, *typed_values in cell_rows
    ]


def test_column_uses_most_common_type_and_other_types_get_variant_columns(spark):
    mixed_values = [
        "1",
        "2",
        "3",
        "4",
        "1.0",
        "1e2",
        "9223372036854775808",
        '"7"',
        "true",
        "null",
    ]
    tied_records = ['{"t": "2024-02-29T12:00:00Z"}', '{"t": "2023-02-29T12:00:00Z"}']
    df = load(
        Store(spark), *(f'{{"n": {value}}}' for value in mixed_values), *tied_records
    )["things"]
    assert df.dtypes[2:] == [
        *(("n", "bigint"), ("t", "string"), ("n__v_double", "double")),
        *(
            ("n__v_boolean", "boolean"),
            ("n__v_string", "string"),
            ("t__v_timestamp", "timestamp"),
        ),
    ]
    assert collect_sorted_tuples(df.select("n__v_double").dropna()) == [
        (1.0,),
        (100.0,),
        (2.0**63,),
    ]
    assert len(values(df)) == 12 and ("0/9", None) in values(df)


def test_nested_arrays_become_child_tables_with_parent_keys(spark):
    tables = load(
        Store(spark), '{"a": {"b": [[5, null], {"value": [6]}, {}]}, "none": []}', '"x"'
    )
    assert {name: values(df) for name, df in tables.items()} == {
        "things": [("0/0", None), ("0/1", "value", "x")],
        "things__a__b": [("0/0/0", None), ("0/0/1", None), ("0/0/2", None)],
        "things__a__b__value": [
            ("0/0/0/0", "value", 5),
            ("0/0/0/1", None),
            ("0/0/1/0", "value", 6),
        ],
        "things__none": [],
    }
    parent_links = collect_sorted_tuples(
        tables["things__a__b__value"], "_space_key", "_parent_path", "_list_index"
    )
    assert parent_links == [("A", "0/0/0", 0), ("A", "0/0/0", 1), ("A", "0/0/1", 0)]


def test_records_round_trip_through_typed_tables_without_shuffle(spark):
    rng = Random(1)

    def generate_record(depth):
        record = {
            key: rng.choice([1, -2.5, True, "text"]) for key in rng.sample("abc", 2)
        }
        if depth and rng.random() < 0.7:
            record["a"] = [generate_record(depth - 1) for _ in range(rng.randint(1, 3))]
        if depth and rng.random() < 0.5:
            record["b"] = generate_record(depth - 1)
        return record

    deeply_nested = json.loads('{"d": ' * 12 + '[{"end": 1}]' + "}" * 12)
    originals = [*(generate_record(2) for _ in range(40)), deeply_nested]
    records_df = parse_json_records(spark, *map(json.dumps, originals))
    rebuilt_by_path = {}

    def get_or_create_parent(node, keys):
        for key in keys[:-1]:
            node = node.setdefault(key, {})
        return node

    for shape in infer_table_shapes(records_df, "things"):
        df = build_typed_rows(records_df, shape)
        assert "Exchange" not in get_physical_plan(df)
        for row in sorted(collect_dicts(df), key=lambda row: row.get("_list_index", 0)):
            record = rebuilt_by_path[shape.lists, row["_row_path"]] = {}
            for field in (
                field for field in shape.fields if row[field.name] is not None
            ):
                get_or_create_parent(record, field.keys)[field.keys[-1]] = row[
                    field.name
                ]
            if shape.lists:
                parent, keys = (
                    rebuilt_by_path[shape.lists[:-1], row["_parent_path"]],
                    shape.lists[-1],
                )
                get_or_create_parent(parent, keys).setdefault(keys[-1], []).append(
                    record
                )
    restored = [rebuilt_by_path[(), str(i)] for i in range(len(originals))]
    assert json.dumps(restored, sort_keys=True) == json.dumps(originals, sort_keys=True)


def test_special_characters_and_colliding_keys_preserve_all_values(spark):
    keys = [
        "",
        "a",
        "A",
        "a.b",
        "x`y",
        "'\"",
        "two words",
        "_row_path",
        "é/*",
        "p__q",
        "p__q_2",
    ]
    record = {key: i for i, key in enumerate(keys)}
    nested_fields = {"p": {"q": -1}, "../up": [1], "L": [2], "l": [3]}
    tables = load(Store(spark), json.dumps(record | nested_fields))
    expected = record | {"p__q": -1, "p__q_3": record["p__q"]}
    assert {name: value for _, name, value in values(tables.pop("things"))} == expected
    child_values = {name: values(df)[0][2] for name, df in tables.items()}
    assert child_values == {"things__../up": 1, "things__L": 2, "things__l": 3}


def test_load_replaces_all_tables_of_its_own_resources_only(spark):
    store = Store(spark)
    other_source = replace(SOURCE, resources=(ApiResource("others"),))
    load(store, '{"old": [1], "x": 1}')
    load(store, '{"list": [1]}', source=other_source)
    tables = load(store, '{"x": "now text"}')
    assert sorted(store) == ["typed_others", "typed_others__list", "typed_things"]
    assert values(tables["things"]) == [("0/0", "x", "now text")]


def test_too_many_dynamic_keys_raise_instead_of_being_dropped(spark):
    records_df = parse_json_records(spark, *(f'{{"user {i}": 1}}' for i in range(11)))
    assert len(infer_table_shapes(records_df, "things", max_places=11)[0].fields) == 11
    with pytest.raises(TooManyPathsError, match="user"):
        infer_table_shapes(records_df, "things", max_places=10)


def test_parse_rfc_3339_accepts_only_complete_valid_datetimes(spark):
    cases = {
        "2024-07-22t04:59:23.1234567z": datetime(2024, 7, 22, 4, 59, 23, 123456, UTC),
        "2024-01-01T00:10:00+05:30": datetime(2023, 12, 31, 18, 40, tzinfo=UTC),
        "1969-12-31T23:00:00.5-00:30": datetime(1969, 12, 31, 23, 30, 0, 500000, UTC),
        "2024-01-01T00:00:00-23:59": datetime(2024, 1, 1, 23, 59, tzinfo=UTC),
        "2016-12-31T15:59:60-08:00": datetime(2017, 1, 1, tzinfo=UTC),
    }
    invalid_inputs = """
        2024-07-22 2024-07-22T04:59:23 2024-02-30T00:00:00Z 2024-01-01T24:00:00Z 20240101T000000Z
        2024-01-01T12:00:60Z 2024-01-01T00:00:00+0530 2024-01-01T00:00:00.Z unknown
    """
    cases |= dict.fromkeys(
        [*invalid_inputs.split(), "2024-07-22 04:59:23Z", "2024-07-22T04:59:23Z\n", ""]
    )
    df = create_df(spark, "text string", list(zip(cases)))
    assert (
        dict(collect_sorted_tuples(df.select("text", parse_rfc_3339(col("text")))))
        == cases
    )
