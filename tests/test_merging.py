"""Tests for merges into bucketed tables and schema evolution."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import (
    collect_dicts,
    create_df,
    get_physical_plan,
    collect_sorted_tuples,
)
from tests.test_refresh import SETTINGS, build_store, make_page, make_saved_crawl
from wikiloom.operators.evolution import SchemaConflict, diff_schemas, evolve_schema
from wikiloom.operators.relational import upsert
from wikiloom.plans import tables
from wikiloom.plans.merging import delete, read_bucketed, merge
from wikiloom.plans.refresh import refresh
from wikiloom.queries import loading
from wikiloom.sources.buckets import BUCKET_BYTES_SETTING, BucketSpec
from wikiloom.sources.store import Store

parse_ddl = StructType.fromDDL


def numbers(spark, start, end, mark):
    return spark.range(start, end).select("id", lit(mark).alias("mark"))


def merge_into(store, df, **options):
    with store.update() as update:
        return merge(update, "table", df, ["id"], **options)


def by_id(df):
    return {row.pop("id"): row for row in collect_dicts(df)}


def get_operators_above_bucketed_scan(plan):
    """Return the operator names on the path from the bucketed table scan to the plan root."""
    lines = [line for line in plan.splitlines() if re.match(r"[ :]*[+:]- [A-Z*]", line)]
    (scan_index,) = (i for i, line in enumerate(lines) if "Bucketed: true" in line)
    operators = []
    depth = re.search(r"[A-Z*]", lines[scan_index]).start()
    for line in reversed(lines[:scan_index]):
        if (indent := re.search(r"[A-Z*]", line).start()) < depth:
            operators.append(re.search(r"[A-Z]\w+", line)[0])
            depth = indent
    return operators


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the final physical plan of every bucketed write."""
    plans, original_write = [], BucketSpec.write

    def write_spy(bucket_spec, df, path):
        bucketed_df = bucket_spec.deal(df)
        bucketed_df.collect()
        plans.append(get_physical_plan(bucketed_df))
        original_write(bucket_spec, df, path)

    monkeypatch.setattr(BucketSpec, "write", write_spy)
    return plans


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize(
    "name", ["pages_upsert", "hierarchy_upsert", "ingest_nested_fields"]
)
def test_merge_join_does_not_shuffle_or_sort_target_table(
    spark, small, set_conf, written_plans, name, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    getattr(loading, name)(spark, small)
    operators = get_operators_above_bucketed_scan(written_plans[-1])
    assert "SortMergeJoin" in operators and not {"Exchange", "Sort"} & set(operators)


def test_refresh_retains_unchanged_chunks_and_vectors_without_shuffle(
    spark, written_plans
):
    store = build_store(
        make_saved_crawl(spark, [make_page(id_, f"first {id_}") for id_ in "1234"]),
        spark,
    )
    refresh(
        make_saved_crawl(spark, [make_page(id_, f"second {id_}") for id_ in "1234"]),
        store,
        SETTINGS,
    )
    written_plans.clear()
    final_pages = [
        make_page("1", "second 1"),
        make_page("2", "third"),
        make_page("3", "second 3"),
        make_page("5", "new"),
    ]
    refresh(make_saved_crawl(spark, final_pages), store, SETTINGS)
    plans = list(written_plans)
    rebuilt_store = build_store(make_saved_crawl(spark, final_pages), spark)
    for table, column in ((tables.CHUNKS, "chunk_text"), (tables.VECTORS, "embedding")):
        (plan,) = (plan for plan in plans if f"{column}#" in plan)
        assert "Exchange" not in get_operators_above_bucketed_scan(plan)
        actual, expected = (
            collect_sorted_tuples(s.read(table), "chunk_id", column)
            for s in (store, rebuilt_store)
        )
        assert actual == expected
        unchanged_df = store.read(table).filter("action = 'kept'")
        assert collect_sorted_tuples(unchanged_df, "chunk_id") == [("1-0",), ("3-0",)]


def test_replace_edges_preserves_bucketing_and_is_idempotent(
    spark, tiny, tmp_path, written_plans
):
    loading.hierarchy_upsert(spark, tiny, output=tmp_path)
    assert collect_sorted_tuples(
        loading.hierarchy_replace_edges(spark, tiny, output=tmp_path)
    )
    assert Store(spark, tmp_path).buckets(tables.HIERARCHY)
    assert "Exchange" not in get_operators_above_bucketed_scan(written_plans[-1])
    assert (
        collect_sorted_tuples(
            loading.hierarchy_replace_edges(spark, tiny, output=tmp_path)
        )
        == []
    )


def test_merge_matches_upsert_and_writes_one_sorted_file_per_bucket(spark):
    store = Store(spark)
    expected_df = numbers(spark, 0, 0, "")
    tables_before = spark.catalog.listTables()
    null_key_df = create_df(spark, "id long, mark string", [(None, "no key")])
    for batch_df in (
        numbers(spark, 0, 300, "a"),
        expected_df,
        numbers(spark, 200, 400, "b"),
        null_key_df,
    ):
        expected_df = upsert(expected_df, batch_df, ["id"])
        assert collect_sorted_tuples(
            merge_into(store, batch_df)
        ) == collect_sorted_tuples(expected_df)
    reopened_store = Store(spark, store.root)
    files = list(
        Path(reopened_store.locations("table")[0].removeprefix("file:")).glob(
            "*.parquet"
        )
    )
    assert len(files) == reopened_store.buckets("table").count
    for file in files:
        ids = pq.read_table(file)["id"].drop_null().to_pylist()
        assert ids == sorted(ids)
    lookup_df = read_bucketed(reopened_store, "table").filter("id = 250")
    assert (
        collect_sorted_tuples(lookup_df) == [(250, "b")]
        and spark.catalog.listTables() == tables_before
    )


def test_deletes_and_not_null_checks_do_not_shuffle_target_table(spark, written_plans):
    store = Store(spark)
    declared_schema = parse_ddl("id long NOT NULL, mark string")
    merge_into(store, numbers(spark, 0, 6, "a"), declared=declared_schema)
    with store.update() as update:
        delete(update, "table", spark.range(5, 9), "id")
    merged_df = merge_into(
        store,
        numbers(spark, 1, 2, "b"),
        declared=declared_schema,
        deleted=spark.range(4),
    )
    assert collect_sorted_tuples(merged_df) == [(1, "b"), (4, "a")]
    assert not any(
        "Exchange" in get_operators_above_bucketed_scan(plan)
        for plan in written_plans[1:]
    )


def test_table_is_rebucketed_when_buckets_exceed_size_limit(spark, set_conf):
    store = Store(spark)
    merge_into(store, numbers(spark, 0, 2000, "a"))
    initial_bucket_count = store.buckets("table").count
    set_conf("spark.sql.shuffle.partitions", "3")
    merge_into(store, numbers(spark, 0, 1, "b"))
    assert store.buckets("table").count == initial_bucket_count
    set_conf(BUCKET_BYTES_SETTING, "600")
    merged_df = merge_into(store, numbers(spark, 1999, 2001, "c"))
    assert store.buckets("table").count in (
        2 * initial_bucket_count,
        4 * initial_bucket_count,
    )
    assert collect_sorted_tuples(merged_df.groupBy("mark").count()) == [
        ("a", 1998),
        ("b", 1),
        ("c", 2),
    ]


def test_schema_evolution_adds_nested_fields_and_matches_by_name(spark):
    stored_ddl = "id int, list array<struct<a: string, b: int>>, map map<string, struct<a: float>>"
    incoming_ddl = """
        map map<string, struct<deep: array<array<struct<c: date>>>, a: double>>, id long,
        list array<struct<new: long, b: short, a: string>>, top struct<x: int>
    """
    store = Store(spark)
    existing_rows = [
        (1, [{"a": "x", "b": 1}, None], {"k": {"a": 0.5}, "n": None}),
        (2, [], None),
    ]
    merge_into(
        store,
        create_df(spark, stored_ddl, [*existing_rows, (3, None, {}), (4, None, None)]),
    )
    original_schema = store.schema("table")
    incoming_df = create_df(
        spark, incoming_ddl, [({}, 4, [{"new": 7, "b": 2, "a": "y"}], {"x": 9})]
    )
    merged_df = merge_into(store, incoming_df)
    assert diff_schemas(original_schema, store.schema("table")) == [
        *(
            "id bigint",
            "list[].new bigint",
            "map[].a double",
            "map[].deep[][].c date",
            "top.x int",
        )
    ]
    assert merged_df.schema["list"].dataType.elementType.names == ["a", "b", "new"]
    assert by_id(merged_df) == {
        1: {
            "list": [{"a": "x", "b": 1, "new": None}, None],
            "map": [("k", {"a": 0.5, "deep": None}), ("n", None)],
            "top": None,
        },
        2: {"list": [], "map": None, "top": None},
        3: {"list": None, "map": [], "top": None},
        4: {"list": [{"a": "y", "b": 2, "new": 7}], "map": [], "top": {"x": 9}},
    }
    evolved_schema = store.schema("table")
    assert by_id(merge_into(store, incoming_df)) == by_id(merged_df)
    assert by_id(
        merge_into(store, create_df(spark, stored_ddl, existing_rows))
    ) == by_id(merged_df)
    assert store.schema("table") == evolved_schema


@pytest.mark.parametrize(
    "incoming, complaint",
    [
        (
            "array<struct<a: int, b: string, c: int NOT NULL>>",
            r"no value for .* v\[\]\.c",
        ),
        ("array<struct<b: string>>", r"lacks required column v\[\]\.a"),
        (
            "array<struct<a: string>>",
            r"v\[\]\.a has changed its type from int to string",
        ),
        ("array<struct<a: double>>", "changed its type"),
        ("array<struct<a: int, B: string>>", "nothing but case"),
        ("struct<a: int, b: string>", "v has changed its type"),
    ],
)
def test_incompatible_nested_change_raises_schema_conflict(spark, incoming, complaint):
    with pytest.raises(SchemaConflict, match=complaint):
        evolve_schema(
            parse_ddl("v array<struct<a: int NOT NULL, b: string>>"),
            parse_ddl(f"v {incoming}"),
        )


def test_null_in_required_nested_field_fails_merge_and_leaves_table_unchanged(spark):
    store = Store(spark)
    ddl_template = "id int, v array<struct<a: int%s>>"
    declared_schema = parse_ddl(ddl_template % " NOT NULL")
    valid_df = create_df(spark, ddl_template % "", [(1, [{"a": 1}, None]), (2, None)])
    merge_into(store, valid_df, declared=declared_schema)
    with pytest.raises(Exception, match=r"required column v\[\]\.a is null"):
        merge_into(store, create_df(spark, ddl_template % "", [(3, [{"a": None}])]))
    assert by_id(Store(spark, store.root).read("table")) == by_id(valid_df)


def test_ingest_nested_fields_is_idempotent(spark, tiny, tmp_path):
    def ingest_and_snapshot():
        loading.ingest_nested_fields(spark, tiny, output=tmp_path)
        written_df = Store(spark, tmp_path).read(tables.PAGES)
        return written_df.schema, by_id(written_df)

    schema, pages = ingest_and_snapshot()
    assert ingest_and_snapshot() == (schema, pages)
    for page in pages.values():
        assert (page["content_html"] is None) == (page["load_id"] is None)
