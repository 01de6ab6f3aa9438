"""Streaming jobs that replay the input tables in micro-batches and return their final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wikiloom.plans import tables
from wikiloom.queries.inputs import open_seeded_store, read_stored_corpus
from wikiloom.settings import DEFAULT_SETTINGS, Settings
from wikiloom.sources.inputs import read_table, read_tables
from wikiloom.sources.scratch import stage
from wikiloom.sources.store import Store
from wikiloom.streaming import asks, logs, pages
from wikiloom.streaming.replay import replay


def stream_ingest_responses(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream API responses into the page and hierarchy tables, quarantining invalid input.

    Returns each page as of the latest response that contained it, with its edge count. The stream
    is stopped and resumed once.
    """
    store = Store(spark, output)
    replay(
        store,
        pages.ingest_responses,
        read_table(spark, data_dir, "api_responses", spread=True),
    )
    edges_by_page = store.read(tables.HIERARCHY).groupBy(col("page_id").alias("id"))
    return (
        store.read(tables.PAGES)
        .select(
            "id", "title", "content", "parent_id", "space_key", "version", "response_id"
        )
        .join(edges_by_page.agg(count("*").alias("edge_count")), "id", "left")
        .fillna({"edge_count": 0})
    )


def stream_pages_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert a stream of landed pages into the page table; late rows never overwrite a newer load.

    Returns every stored or landed page with its delivery count. The stream is stopped and resumed
    once.
    """
    store = open_seeded_store(spark, data_dir, output, tables.PAGES)
    replay(store, pages.upsert_pages, read_table(spark, data_dir, "landed_pages"))
    output_columns = (
        "id",
        "title",
        "space_key",
        "version",
        "load_id",
        "record_id",
        "deliveries",
    )
    return store.read(tables.PAGES).select(*output_columns).fillna({"deliveries": 0})


def stream_index_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Chunk and embed pages as they land, so that edits are searchable without an index rebuild.

    Returns the chunks and vectors of each page's latest record only. The stream is stopped and
    resumed once.
    """
    store = Store(spark, output)
    job = partial(pages.refresh_index, settings=settings)
    replay(store, job, read_table(spark, data_dir, "landed_pages"))
    return (
        store.read(tables.CHUNKS)
        .select("chunk_id", "document_id", "record_id", "title", "chunk_text")
        .join(store.read(tables.VECTORS).select("chunk_id", "embedding"), "chunk_id")
    )


def stream_daily_edits(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count edits by space and day as pages land, to measure how fast the index goes stale.

    Each version is counted once, on the UTC date it was created, regardless of duplicate or
    late-arriving records.
    """
    store = Store(spark, output)
    versions = read_table(spark, data_dir, "landed_pages").select(*pages.EDIT_COLUMNS)
    replay(store, pages.count_edits, versions, stop_once=False)
    return pages.daily_edits(store)


def stream_answer_questions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Answer questions from the stored index as they arrive, and log each answer's sources.

    Returns the answer log, with one row per question. The stream is stopped and resumed once.
    """
    store = Store(spark, output)
    questions, chunks = read_tables(spark, data_dir, "questions", "wiki_chunks")
    corpus = stage(read_stored_corpus(spark, data_dir, settings))
    job = partial(
        asks.answer_questions, corpus=corpus, chunks=chunks, settings=settings
    )
    replay(store, job, questions)
    return logs.ANSWERS.read(store)


def stream_ask_sessions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Sessionize each user's questions as they arrive, to measure how many attempts users need.

    An inactivity gap of over 30 minutes ends a session, and anonymous requests are excluded. The
    stream is stopped and resumed once.
    """
    store = Store(spark, output)
    ask_log = read_table(spark, data_dir, "ask_log").select(
        "ask_id", "asked_at", "user_id", "question"
    )
    replay(store, asks.track_sessions, ask_log)
    return asks.sessions(store).drop("last_ask_id")


def stream_rating_join(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Join streamed questions to the ratings given within an hour, as feedback for page owners.

    Returns one row per matched rating, with the delay from question to rating in milliseconds.
    """
    store = Store(spark, output)
    ask_log, hits = read_tables(spark, data_dir, "ask_log", "ask_hits")
    questions = ask_log.select("ask_id", "asked_at", "question")
    replay(store, asks.match_ratings, questions, hits, stop_once=False)
    return logs.TIMELY_RATINGS.read(store)
