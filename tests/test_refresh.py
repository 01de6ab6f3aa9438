"""Tests for store refresh: data retention, skipped writes and visibility in the SQL catalog."""

import json
import logging
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests.support import create_df, create_input_df, collect_sorted_tuples
from wikiloom.operators.compression import quantize
from wikiloom.plans import answer, curate, embed, tables, vector_space
from wikiloom.plans.ingest import Crawl, ingest
from wikiloom.plans.page_index import list_vector_tables
from wikiloom.plans.purge import purge
from wikiloom.plans.refresh import refresh
from wikiloom.settings import (
    ChunkingConfig,
    LayerSchemas,
    ModelConfig,
    Settings,
    WikiSource,
)
from wikiloom.sources.store import Store
from wikiloom.sources.wiki import HttpWikiClient, HttpResponse, SavedResponses

SETTINGS = Settings(
    layers=LayerSchemas("fresh_raw", "fresh_staging", None, "fresh_marts")
)
DERIVED_TABLES = (
    tables.PAGES,
    tables.HIERARCHY,
    tables.DOCUMENTS,
    tables.CHUNKS,
    tables.VECTORS,
)


def make_page(id_, text="some text", parent="root"):
    body = {"storage": {"value": text}}
    return {
        "id": id_,
        "title": "T",
        "body": body,
        "ancestors": [{"id": parent, "title": "P"}],
    }


def make_crawl(spark, client, page_size=100):
    return Crawl(
        WikiSource(page_size=page_size),
        client,
        create_df(spark, "space_key string", [("A",)]),
    )


def make_saved_crawl(spark, *result_lists):
    """Build a complete crawl that replays one response per result list, then an empty one."""
    rows = [
        {
            "response_id": n,
            "space_key": "A",
            "start_offset": 100 * n,
            "http_status": 200,
        }
        | {"body": json.dumps({"results": results})}
        for n, results in enumerate([*result_lists, []])
    ]
    return make_crawl(
        spark, SavedResponses(create_input_df(spark, "api_responses", rows))
    )


def build_store(crawl, spark):
    store = Store(spark)
    ingest(crawl, store)
    curate.publish_layers(store, SETTINGS)
    embed.embed_all(store, SETTINGS)
    return store


def count_folders_written(store, job):
    counts_before = [len((store.root / name).names()) for name in DERIVED_TABLES]
    job()
    return [
        len((store.root / name).names()) - n
        for name, n in zip(DERIVED_TABLES, counts_before, strict=True)
    ]


def test_no_pages_are_lost_when_server_caps_page_size(spark):
    pages = [make_page(str(n)) for n in range(200)]

    def capped_transport(url, headers):
        params = dict(parse_qsl(urlsplit(url).query))
        results = pages[int(params["start"]) :][: min(int(params["limit"]), 25)]
        return HttpResponse(200, json.dumps({"results": results}))

    store = build_store(make_saved_crawl(spark, pages[:100], pages[100:]), spark)
    crawl = make_crawl(
        spark, HttpWikiClient(2, transport=capped_transport), page_size=90
    )
    assert collect_sorted_tuples(
        crawl.audit(), "outcome", "elements", "short_responses"
    ) == [("complete", 200, 0)]
    assert count_folders_written(store, lambda: refresh(crawl, store)) == [0] * 5
    assert store.count(tables.PAGES) == 200


def test_enveloped_pages_and_spaces_with_short_responses_are_not_purged(spark):
    store = build_store(
        make_saved_crawl(spark, [make_page("1"), make_page("skipped"), make_page("3")]),
        spark,
    )
    crawl_with_gap = make_saved_crawl(
        spark, [make_page("1")], [make_page("3"), {"data": make_page("wrapped")}]
    )
    refresh(crawl_with_gap, store)
    assert purge(store, crawl_with_gap).isEmpty() and store.count(tables.PAGES) == 4
    refresh(
        make_saved_crawl(spark, [make_page("1"), {"data": make_page("wrapped")}]), store
    )
    assert collect_sorted_tuples(store.read(tables.VECTORS), "chunk_id") == [
        ("1-0",),
        ("wrapped-0",),
    ]


def test_refresh_writes_each_table_once_is_idempotent_and_updates_catalog(spark):
    future_dated_page = make_page("same") | {
        "version": {"when": "2999-01-01T00:00:00Z"}
    }
    unchanged = [
        future_dated_page,
        make_page("blank", ""),
        make_page("child", parent="gone"),
    ]
    store = build_store(
        make_saved_crawl(spark, [*unchanged, make_page("edited"), make_page("gone")]),
        spark,
    )
    crawl = make_saved_crawl(
        spark, [*unchanged, make_page("edited", "news"), make_page("new")]
    )
    assert count_folders_written(store, lambda: refresh(crawl, store)) == [1] * 5
    reopened = Store(spark, store.root)
    assert count_folders_written(store, lambda: refresh(crawl, reopened)) == [0] * 5

    expected_texts = dict.fromkeys(["child-0", "new-0", "same-0"], "some text") | {
        "edited-0": "news"
    }
    assert (
        dict(
            collect_sorted_tuples(
                spark.table("fresh_marts.fct_chunks"), "chunk_id", "chunk_text"
            )
        )
        == expected_texts
    )
    vectors = collect_sorted_tuples(
        spark.table("fresh_marts.chunk_embeddings"), "chunk_id", "action"
    )
    assert [action for _, action in vectors] == ["kept", "refreshed", "added", "kept"]
    for relation in (
        "fresh_staging.stg_pages",
        "fresh_raw.int_documents",
        "fresh_raw.hierarchy",
    ):
        assert spark.table(relation).count() == 5


def test_different_encoder_is_rejected_until_its_index_is_built(spark):
    store = build_store(make_saved_crawl(spark, [make_page("1")]), spark)
    candidate_settings = Settings(models=ModelConfig.named(dimension=8))
    question = create_df(spark, "question_id long, question string", [(1, "some text")])
    for job in (
        lambda: answer.ask(Store(spark, store.root), question, candidate_settings),
        lambda: embed.embed_changed(store, candidate_settings),
        lambda: refresh(None, store, candidate_settings),
    ):
        with pytest.raises(embed.EncoderMismatchError):
            job()
    embed.embed_all(store, candidate_settings, tables.CANDIDATE_VECTORS)
    for settings, table in (
        (candidate_settings, tables.CANDIDATE_VECTORS),
        (SETTINGS, tables.VECTORS),
    ):
        assert collect_sorted_tuples(
            answer.ask(store, question, settings, table), "chunk_ids"
        ) == [("1-0",)]


@pytest.mark.parametrize(
    "job, left",
    [(lambda crawl, store: purge(store, crawl), ["edited-0"]), (refresh, [])],
)
def test_stale_chunks_are_removed_from_all_vector_tables(spark, job, left):
    store = build_store(
        make_saved_crawl(
            spark, [make_page("same"), make_page("edited"), make_page("gone")]
        ),
        spark,
    )
    embed.embed_all(
        store, Settings(models=ModelConfig.named(dimension=8)), tables.CANDIDATE_VECTORS
    )
    corpus = store.read(tables.VECTORS).select("chunk_id", "embedding")
    store.replace(tables.QUANTIZED_VECTORS, quantize(corpus))
    vector_space.build_index(store, tables.CHUNK_INDEX, corpus, 64)
    vector_space.build_pq_index(store, corpus, 64)
    job(
        make_saved_crawl(
            spark, [make_page("same"), {"data": make_page("edited", "news")}]
        ),
        store,
    )

    secondary_tables = [
        name for name in list_vector_tables(store) if name != tables.VECTORS
    ]
    vector_dfs = [
        *map(store.read, secondary_tables),
        spark.table("fresh_marts.candidate_embeddings"),
    ]
    assert [collect_sorted_tuples(df, "chunk_id") for df in vector_dfs] == [
        [*zip([*left, "same-0"])]
    ] * 5
    assert spark.table("fresh_marts.chunk_embeddings").count() == 2
    assert (
        vector_space.open_index(store, tables.CHUNK_INDEX, 64).sizes.sum()
        == len(left) + 1
    )
    assert store.buckets(tables.PAGES) and store.buckets(tables.HIERARCHY)


def test_changing_chunk_size_rechunks_every_page_once(spark):
    crawl = make_saved_crawl(
        spark, [make_page("1", "a b c d e"), make_page("2", "f g h")]
    )
    store = build_store(crawl, spark)
    small_chunk_settings = Settings(chunking=ChunkingConfig(2, 0))
    assert (
        refresh(crawl, store, small_chunk_settings).encoded.count()
        == store.count(tables.VECTORS)
        == 5
    )
    assert max(collect_sorted_tuples(store.read(tables.CHUNKS), "word_count")) == (2,)
    assert (
        count_folders_written(
            store, lambda: refresh(crawl, store, small_chunk_settings)
        )
        == [0] * 5
    )
    assert collect_sorted_tuples(curate.refresh_chunks(store), "chunk_text") == [
        ("a b c d e",),
        ("f g h",),
    ]


def test_ingest_reports_and_logs_metrics(spark, caplog):
    store = Store(spark)
    invalid_items = [
        [make_page("in a list")],
        None,
        {"a": 1},
        {"id": None},
        {"id": "4"},
    ]
    ingest(make_saved_crawl(spark, [make_page("1")]), store)
    crawl = make_saved_crawl(
        spark,
        [make_page("1"), make_page("2", parent="old"), make_page("2"), *invalid_items],
    )
    with caplog.at_level(logging.INFO, "wikiloom"):
        report = ingest(crawl, store)
    assert collect_sorted_tuples(report.by_space) == [
        ("A", "complete", 8, 2, 1, 1, 1, 1, 1, 1, 2, 1)
    ]
    assert f"{store.root}: items 8, not_object 2" in caplog.text
    rerun_totals = ingest(crawl, store).totals()
    assert (
        rerun_totals["pages_inserted"],
        rerun_totals["edges_inserted"],
        rerun_totals["edges_replaced"],
    ) == (0, 0, 3)
