"""Streaming tests that feed one file per micro-batch and restart from persisted state each time."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import at, create_input_df, collect_sorted_tuples, write_rows
from wikiloom.plans import answer
from wikiloom.plans.page_index import ChunkingMismatchError
from wikiloom.plans.tables import CHUNKS, HIERARCHY, PAGES, VECTORS
from wikiloom.settings import ChunkingConfig, Settings
from wikiloom.sources import schemas
from wikiloom.sources.store import Store
from wikiloom.streaming import asks, logs, pages
from wikiloom.streaming.jobs import StreamJob
from wikiloom.streaming.replay import replay


class FileStreamSource:
    def __init__(self, spark, base_dir, table):
        self._folder = base_dir / table
        self._table = table
        self._folder.mkdir()
        self.stream = spark.readStream.schema(schemas.INPUT_SCHEMAS[table]).parquet(
            str(self._folder)
        )

    def receive(self, *rows):
        file_index = len(list(self._folder.iterdir()))
        write_rows(self._folder / f"{file_index}.parquet", self._table, list(rows))


@pytest.fixture
def run(spark, tmp_path):
    def run_until_idle(job):
        job.start(
            Store(spark, tmp_path / "store"), state_partitions=1
        ).awaitTermination()
        return Store(spark, tmp_path / "store")

    return run_until_idle


def make_landed_page(record_id, load_id, page_id, text=""):
    body = {"storage": {"value": text}}
    return {"record_id": record_id, "load_id": load_id, "id": page_id, "body": body}


def make_response(response_id, title, parent_id):
    page = {"id": "a", "title": title, "ancestors": [{"id": parent_id}]}
    body = json.dumps({"results": [page, "no page"]})
    return {"response_id": response_id, "http_status": 200, "body": body}


def ask(ask_id, minutes):
    asked_at = at(minutes=minutes)
    return {
        "ask_id": ask_id,
        "user_id": 7,
        "asked_at": asked_at,
        "question": f"{ask_id}?",
    }


def test_late_page_does_not_overwrite_newer_version(spark, tmp_path, run):
    source = FileStreamSource(spark, tmp_path, "landed_pages")
    job = pages.upsert_pages(source.stream)
    source.receive(
        make_landed_page(1, 2, "a", "new"), make_landed_page(2, 1, "b", "old")
    )
    assert collect_sorted_tuples(run(job).read(PAGES), "id", "content") == [
        ("a", "new"),
        ("b", "old"),
    ]
    late_rows = [
        make_landed_page(3, 1, "a", "old"),
        make_landed_page(4, 2, "b", "new"),
        make_landed_page(5, 2, None),
    ]
    source.receive(*late_rows)
    store = run(job)
    job.commit(store, create_input_df(spark, "landed_pages", late_rows), batch_id=1)
    merged_rows = collect_sorted_tuples(
        store.read(PAGES), "id", "content", "deliveries"
    )
    assert merged_rows == [("a", "new", 2), ("b", "new", 2)]


def test_shortened_and_emptied_pages_permanently_drop_stale_chunks_and_vectors(
    spark, tmp_path, run
):
    source = FileStreamSource(spark, tmp_path, "landed_pages")
    job = pages.refresh_index(source.stream, Settings(chunking=ChunkingConfig(1, 0)))
    source.receive(
        make_landed_page(1, 1, "a", "x y z"), make_landed_page(2, 1, "b", "x")
    )
    assert run(job).count(CHUNKS) == run(job).count(VECTORS) == 4
    source.receive(
        make_landed_page(3, 3, "a", "w"), make_landed_page(4, 3, "b", "<p></p>")
    )
    run(job)
    source.receive(
        make_landed_page(3, 3, "a", "w"), make_landed_page(5, 2, "b", "back again")
    )
    store = run(job)
    assert collect_sorted_tuples(store.read(CHUNKS), "chunk_id", "chunk_text") == [
        ("a-0", "w")
    ]
    assert collect_sorted_tuples(store.read(VECTORS), "chunk_id", "record_id") == [
        ("a-0", 3)
    ]
    question_df = create_input_df(
        spark, "questions", [{"question_id": 1, "question": "w x"}]
    )
    assert collect_sorted_tuples(
        answer.ask(store, question_df), "chunk_ids", "answer"
    ) == [("a-0", "w")]


def test_streams_sharing_a_store_preserve_each_others_rows_and_columns(
    spark, tmp_path, run
):
    response_source, page_source = (
        FileStreamSource(spark, tmp_path, name)
        for name in ("api_responses", "landed_pages")
    )
    ingest_job = pages.ingest_responses(response_source.stream)
    upsert_job = pages.upsert_pages(page_source.stream)
    for response_id, title in enumerate(["old", "new"]):
        response_source.receive(make_response(response_id, title, "1"))
        run(ingest_job)
    page_source.receive(make_landed_page(1, 1, "other"))
    store = run(upsert_job)
    for job in (ingest_job, upsert_job):
        job.compact(store)
        actual = collect_sorted_tuples(
            store.read(PAGES), "id", "title", "response_id", "position", "deliveries"
        )
        assert actual == [("a", "new", 1, 0, None), ("other", None, None, None, 1)]


def test_longer_merge_interval_defers_batches_and_produces_same_tables(
    spark, tmp_path, run
):
    source = FileStreamSource(spark, tmp_path, "landed_pages")
    job = pages.refresh_index(
        source.stream, Settings(chunking=ChunkingConfig(1, 0)), merge_every=2
    )
    source.receive(
        make_landed_page(1, 1, "a", "x y z"), make_landed_page(2, 3, "b", "new")
    )
    assert CHUNKS not in run(job)
    source.receive(
        make_landed_page(3, 2, "a", "w"), make_landed_page(4, 2, "b", "too late")
    )
    assert collect_sorted_tuples(run(job).read(CHUNKS), "chunk_text") == [
        ("new",),
        ("w",),
    ]
    source.receive(make_landed_page(5, 3, "a", ""))
    store = run(job)
    assert store.count(CHUNKS) == 2
    job.compact(store)
    assert collect_sorted_tuples(store.read(CHUNKS), "chunk_id") == [("b-0",)]
    assert collect_sorted_tuples(store.read(VECTORS), "chunk_id") == [("b-0",)]
    with pytest.raises(ChunkingMismatchError):
        batch_df = create_input_df(
            spark, "landed_pages", [make_landed_page(6, 4, "a", "x y")]
        )
        pages.refresh_index(source.stream).commit(store, batch_df, batch_id=3)


def test_invalid_responses_and_items_are_quarantined_once(spark, tmp_path, run):
    source = FileStreamSource(spark, tmp_path, "api_responses")
    job = pages.ingest_responses(source.stream)
    source.receive(make_response(2, "new", "1"), {"response_id": 3, "http_status": 503})
    run(job)
    source.receive(make_response(1, "old", "2"))
    store = run(job)
    assert collect_sorted_tuples(store.read(PAGES), "id", "title") == [("a", "new")]
    assert collect_sorted_tuples(store.read(HIERARCHY)) == [
        ("a", "1", 1),
        ("a", "2", 1),
    ]
    items_df = logs.QUARANTINED_ITEMS.read(store)
    responses_df = logs.QUARANTINED_RESPONSES.read(store)
    assert collect_sorted_tuples(items_df, "response_id", "reason") == [
        (1, "not_object"),
        (2, "not_object"),
    ]
    assert collect_sorted_tuples(responses_df, "response_id", "reason") == [
        (3, "http_error")
    ]


def test_late_ask_merges_two_sessions_after_crash_recovery(spark, tmp_path, run):
    class FailAfterCommitJob(StreamJob):
        def commit(self, store, batch, batch_id):
            super().commit(store, batch, batch_id)
            raise OSError("lost the machine")

    def fail_before_commit(update, batch):
        job.apply(update, batch)
        raise OSError("lost the machine")

    source = FileStreamSource(spark, tmp_path, "ask_log")
    job = asks.track_sessions(source.stream)
    source.receive(ask(1, 0), ask(2, 60), ask(3, 90.001))
    for failing_job in (
        replace(job, apply=fail_before_commit),
        FailAfterCommitJob(**vars(job)),
    ):
        with pytest.raises(StreamingQueryException, match="lost the machine"):
            run(failing_job)
    assert asks.sessions(run(job)).count() == 3
    source.receive(ask(4, 30), ask(1, 0))
    sessions_df = asks.sessions(run(job))
    assert collect_sorted_tuples(
        sessions_df, "started_at", "ended_at", "asks", "last_question"
    ) == [
        (at(), at(minutes=60), 3, "2?"),
        (at(minutes=90.001), at(minutes=90.001), 1, "3?"),
    ]


def test_rating_is_buffered_until_its_ask_arrives_and_joins_once(spark, tmp_path, run):
    def make_rating(rank, **delay):
        return {"ask_id": 1, "hit_rank": rank, "helpful": True, "rated_at": at(**delay)}

    ask_source = FileStreamSource(spark, tmp_path, "ask_log")
    rating_source = FileStreamSource(spark, tmp_path, "ask_hits")
    job = asks.match_ratings(ask_source.stream, rating_source.stream)
    rating_source.receive(
        make_rating(1), make_rating(2, hours=1), make_rating(3, hours=1, microseconds=1)
    )
    run(job)
    ask_source.receive(ask(1, 0), ask(1, 0))
    rating_source.receive(make_rating(1), make_rating(4, microseconds=-1))
    matched_df = logs.TIMELY_RATINGS.read(run(job))
    assert collect_sorted_tuples(matched_df, "hit_rank", "delay_ms") == [
        (1, 0),
        (2, 3_600_000),
    ]


def test_replay_runs_multiple_batches_and_restores_session_config(spark):
    version = {"number": 1, "when": "2001-01-01T23:00:00-02:00"}
    rows = [
        make_landed_page(n, n, str(n % 3)) | {"space_key": "S", "version": version}
        for n in range(30)
    ]
    input_df = create_input_df(spark, "landed_pages", rows).coalesce(1)
    store = Store(spark)
    original_conf = spark.conf.getAll
    replay(store, pages.count_edits, input_df, batches=2)
    assert collect_sorted_tuples(pages.daily_edits(store).drop("day")) == [
        ("S", 3, 3, 3)
    ]
    assert (
        store.progress("stream.count_edits") == 1 and spark.conf.getAll == original_conf
    )
    with pytest.raises(ValueError, match="has run on this store before"):
        replay(store, pages.count_edits, input_df)
