import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import create_df, create_input_df, collect_sorted_tuples
from wikiloom.operators.evolution import SchemaConflict, evolve_schema
from wikiloom.plans import backlog, tables
from wikiloom.plans.loading import load
from wikiloom.queries import crawling, loading
from wikiloom.sources import schemas
from wikiloom.sources.inputs import read_table
from wikiloom.sources.store import Store

EDGES_SCHEMA = "page_id string, ancestor_id string, level long"


def pages(spark, **versions):
    return create_df(
        spark, "id string, version long", list(versions.items())
    ).selectExpr(
        "*",
        "array(named_struct('id', '1', 'title', 'Home')) AS ancestors",
        "array(id) AS labels",
    )


def snapshot_tables(store, *names):
    return {name: collect_sorted_tuples(store.read(name)) for name in names}


@pytest.fixture
def filled(spark):
    store = Store(spark)
    load(
        store,
        pages(spark, a=1, b=5),
        create_df(spark, EDGES_SCHEMA, [("a", "1", 1), ("a", "3", 2)]),
    )
    return store


def test_a_load_replaces_by_key_and_deletes_nothing(spark, filled):
    load(
        filled,
        pages(spark, b=2, c=1),
        create_df(spark, EDGES_SCHEMA, [("a", "1", 4), ("a", "5", 2)]),
    )
    assert collect_sorted_tuples(filled.read(tables.PAGES), "id", "version") == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
    ]
    assert collect_sorted_tuples(filled.read(tables.HIERARCHY)) == [
        ("a", "1", 4),
        ("a", "3", 2),
        ("a", "5", 2),
    ]
    assert collect_sorted_tuples(filled.read(tables.PAGE_LABELS)) == [
        (id_, 0, id_) for id_ in "abc"
    ]


def test_only_nullable_columns_can_be_added():
    def evolved(stored, incoming):
        return evolve_schema(
            StructType.fromDDL(stored), StructType.fromDDL(incoming)
        ).names

    assert evolved("id string, old int", "id string NOT NULL, new int") == [
        "id",
        "old",
        "new",
    ]
    for incoming in ("id string, new int NOT NULL", "id long", "new int"):
        with pytest.raises(SchemaConflict):
            evolved("id string NOT NULL", incoming)


def test_a_conflict_drops_the_tables_only_when_asked_and_when_the_reload_works(
    spark, filled
):
    grown = pages(spark, c=1).withColumn("new", lit(1))
    no_edges = create_df(spark, EDGES_SCHEMA, [])
    required = schemas.mark_non_nullable(grown.schema.toNullable(), "new")
    before = snapshot_tables(filled, tables.PAGES, tables.HIERARCHY)
    with pytest.raises(SchemaConflict):
        load(filled, grown, no_edges, required)
    with pytest.raises(Exception, match="required column new is null"):
        unfilled = grown.withColumn("new", lit(None).cast("int"))
        load(filled, unfilled, no_edges, required, reload_on_conflict=True)
    assert snapshot_tables(Store(spark, filled.root), *before) == before

    load(filled, grown, no_edges, required, reload_on_conflict=True)
    assert collect_sorted_tuples(filled.read(tables.PAGE_ANCESTORS)) == [
        ("c", 0, "1", "Home")
    ]
    assert (filled.count(tables.PAGES), filled.count(tables.HIERARCHY)) == (1, 0)


def test_a_backlog_goes_on_where_it_died(spark, monkeypatch):
    rows = [(1, "a", "1"), (1, None, "1"), (2, "a", "2"), (2, "b", "1"), (2, "b", "1")]
    landed = [
        {
            "record_id": number,
            "load_id": load_id,
            "id": id_,
            "ancestors": [{"id": parent}],
        }
        for number, (load_id, id_, parent) in enumerate(rows)
    ]
    landed = create_input_df(spark, "landed_pages", landed)
    store = Store(spark)
    steps = []

    def recorded(step):
        def run(update, load_rows):
            step(update, load_rows)
            steps.append(step.__name__.removeprefix("add_"))
            if len(steps) == 4:
                raise OSError("lost the machine")

        return run

    for name in ("add_pages", "add_edges"):
        monkeypatch.setattr(backlog, name, recorded(getattr(backlog, name)))
    with pytest.raises(OSError):
        backlog.process_backlog(store, landed)
    restarted = Store(spark, store.root)
    assert collect_sorted_tuples(
        backlog.read_current_pages(restarted), "id", "load_id"
    ) == [("a", 2), ("b", 2)]
    assert collect_sorted_tuples(backlog.read_current_hierarchy(restarted)) == [
        ("a", "1", 1, 1)
    ]
    assert backlog.process_backlog(restarted, landed) and backlog.process_backlog(
        restarted, landed
    )

    assert steps == ["pages", "edges", "pages", "edges", "edges"]
    reports = [(1, 2, 1, 1, 0, 1, 1, 1), (2, 3, 0, 1, 1, 2, 2, 3)]
    assert collect_sorted_tuples(backlog.finished_loads(restarted)) == reports
    edges = [("a", "1", 1, 1), ("a", "2", 1, 2), ("b", "1", 1, 2)]
    assert collect_sorted_tuples(restarted.read(tables.HIERARCHY)) == edges
    assert collect_sorted_tuples(restarted.read(tables.PAGES), "id", "load_id") == [
        ("a", 2),
        ("b", 2),
    ]
    assert [
        len((store.root / name).names()) for name in (tables.PAGES, tables.HIERARCHY)
    ] == [1, 1]


def test_loading_a_crawl_again_changes_no_table(spark, tiny, tmp_path):
    names = (tables.PAGES, tables.HIERARCHY, tables.PAGE_LABELS, tables.REJECTED_ITEMS)
    kept = crawling.ingest_crawl(spark, tiny, output=tmp_path).where("action = 'kept'")
    written = Store(spark, tmp_path).read(tables.PAGES)
    assert set(written.columns) == set(schemas.PAGES_SCHEMA.names)
    assert collect_sorted_tuples(
        written.where("content_html IS NULL"), "id"
    ) == collect_sorted_tuples(kept, "id")
    first = snapshot_tables(Store(spark, tmp_path), *names)
    crawling.ingest_crawl(spark, tiny, output=tmp_path)
    assert snapshot_tables(Store(spark, tmp_path), *names) == first


def test_the_listed_edge_changes_lead_to_the_written_table(spark, tiny, tmp_path):
    edges = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(read_table(spark, tiny, "stored_hierarchy"))
    }
    changes = collect_sorted_tuples(
        loading.hierarchy_replace_edges(spark, tiny, output=tmp_path)
    )
    for page, ancestor, _, old_level, new_level in changes:
        assert edges.pop((page, ancestor), None) == old_level
        if new_level:
            edges[page, ancestor] = new_level
    written = Store(spark, tmp_path).read(tables.HIERARCHY)
    assert changes and collect_sorted_tuples(written) == sorted(
        (*pair, level) for pair, level in edges.items()
    )


def test_a_purge_removes_what_it_reports_and_a_second_finds_nothing(
    spark, small, tmp_path
):
    report = crawling.purge_deleted_pages(spark, small, output=tmp_path).toPandas()
    store = Store(spark, tmp_path)
    gone = set(report.id)
    for table, source, columns in (
        (tables.PAGES, "stored_pages", ["id"]),
        (tables.HIERARCHY, "stored_hierarchy", ["page_id", "ancestor_id"]),
        (tables.CHUNKS, "wiki_chunks", ["document_id"]),
    ):
        before = collect_sorted_tuples(read_table(spark, small, source), *columns)
        assert collect_sorted_tuples(store.read(table), *columns) == [
            row for row in before if not gone & set(row)
        ]
    vectors = read_table(spark, small, "chunk_embeddings").count()
    assert gone and store.count(tables.VECTORS) == vectors - report.vectors.sum()
    assert crawling.purge_deleted_pages(spark, small, output=tmp_path).isEmpty()
