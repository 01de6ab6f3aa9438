import pytest

from tests.support import at, create_df, create_input_df, collect_sorted_tuples
from wikiloom.operators.checks import (
    accepted_values,
    not_null,
    relationships,
    run_checks,
    unique,
)
from wikiloom.operators.documents import split_into_word_windows
from wikiloom.plans import curate, tables
from wikiloom.settings import ChunkingConfig, LayerSchemas, Settings
from wikiloom.sources.store import Store


def create_store_with_pages(spark, *pages):
    rows = [
        {"ancestors": [], "labels": [], "content": "one two"} | page for page in pages
    ]
    store = Store(spark)
    store.replace(tables.PAGES, create_input_df(spark, "stored_pages", rows))
    store.replace(tables.HIERARCHY, create_input_df(spark, "stored_hierarchy", []))
    return store


@pytest.mark.parametrize(
    "chunking",
    [
        ChunkingConfig(),
        ChunkingConfig(1, 0),
        ChunkingConfig(7, 6),
        ChunkingConfig(5, 2),
    ],
)
def test_windows_cover_all_words_without_redundant_chunks(spark, chunking):
    lengths = [*range(12), 200, 201, 360, 361]
    texts = [(length, "\xa0\n".join(map(str, range(length)))) for length in lengths]
    windows_df = split_into_word_windows(
        create_df(spark, "length long, text string", texts), "text", chunking
    )
    expected = []
    for length in lengths:
        start = end = index = 0
        while end < length:
            end = min(start + chunking.size, length)
            words = " ".join(map(str, range(start, end)))
            expected.append((length, index, words, end - start))
            start, index = end - chunking.overlap, index + 1
    assert collect_sorted_tuples(windows_df) == expected


def test_million_word_page_is_chunked_without_truncation(spark):
    page_df = spark.range(1).selectExpr("repeat('word ', 1000000 + int(id)) AS text")
    windows_df = split_into_word_windows(page_df, "text", ChunkingConfig(100, 0))
    assert collect_sorted_tuples(
        windows_df.selectExpr("count(*)", "sum(word_count)")
    ) == [(10_000, 1_000_000)]


@pytest.mark.parametrize("overlap", [-1, 200, 201])
def test_chunking_config_rejects_out_of_range_overlap(overlap):
    with pytest.raises(ValueError, match="overlap"):
        ChunkingConfig(200, overlap)


def test_run_checks_reports_failure_count_for_each_check(spark):
    inputs = {
        "child": create_df(
            spark, "key string", [("a",), ("A",), ("A",), ("",), (None,), (None,)]
        ),
        "parent": create_df(spark, "key string", [("a",), ("a",), (None,)]),
        "nothing": create_df(spark, "key string", []),
    }
    checks = [
        not_null("child.key"),
        unique("child.key"),
        accepted_values("child.key", values=["a"]),
        relationships("child.key", "parent.key"),
        unique("nothing.key"),
    ]
    assert collect_sorted_tuples(run_checks(inputs, checks)) == [
        ("child", "key", "accepted_values", 2, False),
        ("child", "key", "not_null", 2, False),
        ("child", "key", "relationships", 3, False),
        ("child", "key", "unique", 1, False),
        ("nothing", "key", "unique", 0, True),
    ]


def test_republishing_replaces_views_and_tables(spark):
    settings = Settings(
        layers=LayerSchemas("own_default", " own_staging ", None, "own_marts")
    )
    store = create_store_with_pages(
        spark, {"id": "1"}, {"id": "2", "title": "Kept", "parent_id": "1"}
    )
    curate.publish_layers(store, settings)
    updated_pages_df = (
        store.read(tables.PAGES).filter("id = '2'").selectExpr("*", "1 AS n")
    )
    store.replace(tables.PAGES, updated_pages_df)
    relations = curate.publish_layers(store, settings)

    expected_schemas = [
        "own_staging",
        "own_staging",
        "own_default",
        "own_marts",
        "own_marts",
    ]
    assert [relation.schema for relation in relations] == expected_schemas
    table_types = [
        spark.catalog.getTable(str(relation)).tableType for relation in relations
    ]
    assert table_types == ["VIEW", "VIEW", "VIEW", "EXTERNAL", "EXTERNAL"]
    assert collect_sorted_tuples(spark.table("own_staging.stg_pages"), "id", "n") == [
        ("2", 1)
    ]
    view_df = spark.table("own_default.int_documents")
    table_df = spark.table("own_marts.dim_documents")
    assert collect_sorted_tuples(view_df) == collect_sorted_tuples(table_df)
    assert collect_sorted_tuples(spark.table("own_marts.fct_chunks"), "chunk_id") == [
        ("2-0",)
    ]
    failed_df = curate.check_layers(store).filter("NOT passed")
    assert collect_sorted_tuples(failed_df, "column_name", "check_name") == [
        ("parent_id", "relationships")
    ]


def test_publish_does_not_overwrite_managed_table(spark):
    spark.range(3).write.saveAsTable(tables.PAGES)
    with pytest.raises(ValueError, match="not an external table"):
        create_store_with_pages(spark).publish(tables.PAGES, "default")
    assert spark.table(tables.PAGES).count() == 3


def test_stage_failure_skips_downstream_stages(spark, monkeypatch):
    def failing_ingest(*args):
        raise OSError("the wiki is gone")

    monkeypatch.setattr(curate, "ingest", failing_ingest)
    store = create_store_with_pages(spark, {"id": "1"})
    with pytest.raises(OSError):
        curate.build_corpus(None, store)
    assert tables.DOCUMENTS not in store and tables.CHECK_RESULTS not in store


def test_refresh_rechunks_only_new_and_edited_pages(spark):
    store = create_store_with_pages(
        spark,
        {"id": "same", "updated": at()},
        {"id": "undated"},
        {"id": "edited", "updated": at(seconds=1)},
        {"id": "blanked", "updated": at(seconds=1), "content": " "},
        {"id": "new"},
    )
    chunks = [
        {
            "chunk_id": f"{page_id}-0",
            "document_id": page_id,
            "chunk_text": "old",
            "built_at": at(),
        }
        for page_id in ("same", "same", "undated", "edited", "blanked", "deleted")
    ]
    store.replace(tables.CHUNKS, create_input_df(spark, "wiki_chunks", chunks))
    assert collect_sorted_tuples(
        curate.refresh_chunks(store), "chunk_id", "chunk_text", "action"
    ) == [
        ("edited-0", "one two", "rebuilt"),
        ("new-0", "one two", "rebuilt"),
        ("same-0", "old", "kept"),
        ("undated-0", "old", "kept"),
    ]
    removed_chunks = collect_sorted_tuples(store.read(tables.REMOVED_CHUNKS))
    assert removed_chunks == [("blanked-0",), ("deleted-0",), ("edited-0",)]
    assert curate.refresh_chunks(store).filter("action = 'rebuilt'").isEmpty()
