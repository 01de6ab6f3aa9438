"""Streaming jobs for API responses and landed pages. Late-arriving rows are never dropped.

Each job reduces a micro-batch and appends it to its own log tables. Every ``merge_every`` batches,
the logs are merged into the store's page, hierarchy, chunk and vector tables, whose contents do not
depend on arrival order. A merge shuffles only new rows but rewrites the whole table, so use a longer
interval for a large wiki with small batches; ``StreamJob.compact`` then merges any pending rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    now,
    struct,
    zeroifnull,
)

from wikiloom.functions.instants import parse_instant, utc_day
from wikiloom.functions.text import prepend_title
from wikiloom.operators.documents import chunk_documents
from wikiloom.operators.pages import (
    EDGE_KEY,
    RECENCY_COLUMNS,
    edges,
    deduplicate_pages,
    get_latest_records,
    keep_min_level_edges,
    build_page_rows,
)
from wikiloom.operators.records import filter_accepted
from wikiloom.operators.relational import (
    first_per_key,
    lookup_join,
    with_columns_evaluated_once,
)
from wikiloom.operators.responses import find_invalid_responses, explode_results
from wikiloom.plans import tables
from wikiloom.plans.ingest import parse_items, select_rejected_items
from wikiloom.plans.loading import merge_edges, merge_pages
from wikiloom.plans.merging import (
    read_bucketed_columns,
    merge,
    union_matching_stored_rows,
)
from wikiloom.plans.page_index import (
    to_vector_rows,
    check_and_record_index_config,
    replace_pages,
)
from wikiloom.session import run_concurrently
from wikiloom.settings import DEFAULT_SETTINGS, Settings
from wikiloom.sources.scratch import stage
from wikiloom.sources.store import StoreSnapshot, StoreTransaction
from wikiloom.streaming import logs
from wikiloom.streaming.jobs import StreamJob, deduplicate_stream

# The only landed-page columns needed to count edits.
EDIT_COLUMNS = ("record_id", "space_key", "id", "version")


def ingest_responses(responses: DataFrame, merge_every: int = 1) -> StreamJob:
    """Upsert pages and hierarchy edges from valid responses, and quarantine invalid data.

    Each page is taken from the response with the highest id, and each edge keeps its minimum level.
    """

    def process_batch(txn: StoreTransaction, batch_df: DataFrame) -> None:
        items = stage(parse_items(explode_results(batch_df)))
        pages = build_page_rows(
            _get_latest_listed_pages(filter_accepted(items)), "response_id", "position"
        )
        run_concurrently(
            txn.spark,
            lambda: logs.LISTED_PAGES.append(txn, pages),
            lambda: logs.LISTED_EDGES.append(
                txn, keep_min_level_edges(edges(filter_accepted(items)))
            ),
            lambda: logs.QUARANTINED_ITEMS.append(txn, select_rejected_items(items)),
            lambda: logs.QUARANTINED_RESPONSES.append(
                txn, find_invalid_responses(batch_df)
            ),
        )

    def merge_logs(txn: StoreTransaction) -> None:
        if logs.LISTED_PAGES.name in txn:
            pages = union_matching_stored_rows(
                txn, tables.PAGES, logs.LISTED_PAGES.take(txn), ["id"]
            )
            edges = union_matching_stored_rows(
                txn, tables.HIERARCHY, logs.LISTED_EDGES.take(txn), EDGE_KEY
            )
            run_concurrently(
                txn.spark,
                lambda: merge_pages(txn, _get_latest_listed_pages(pages)),
                lambda: merge_edges(
                    txn, first_per_key(edges, EDGE_KEY, [asc("level")])
                ),
            )

    return StreamJob(
        "ingest_responses", responses, process_batch, merge_logs, merge_every
    )


def upsert_pages(landed: DataFrame, merge_every: int = 1) -> StreamJob:
    """Upsert each landed page's latest record into the page table, and count its ``deliveries``."""

    def process_batch(txn: StoreTransaction, batch_df: DataFrame) -> None:
        delivery_counts = batch_df.groupBy("id").agg(count("*").alias("deliveries"))
        latest = get_latest_records(batch_df).join(delivery_counts, "id")
        logs.DELIVERED_PAGES.append(
            txn, build_page_rows(latest, "load_id", "record_id", "deliveries")
        )

    def merge_logs(txn: StoreTransaction) -> None:
        if logs.DELIVERED_PAGES.name in txn:
            pages = union_matching_stored_rows(
                txn, tables.PAGES, logs.DELIVERED_PAGES.take(txn), ["id"]
            )
            delivery_counts = pages.groupBy("id").agg(
                F.sum("deliveries").alias("deliveries")
            )
            merge_pages(
                txn,
                deduplicate_pages(pages).drop("deliveries").join(delivery_counts, "id"),
            )

    return StreamJob("upsert_pages", landed, process_batch, merge_logs, merge_every)


def refresh_index(
    landed: DataFrame, settings: Settings = DEFAULT_SETTINGS, merge_every: int = 1
) -> StreamJob:
    """Replace a page's chunks and vectors whenever a newer record arrives for it.

    A separate table tracks each page's latest record, even for pages with no remaining chunks, so
    a late-arriving row cannot restore stale chunks.
    """

    def process_batch(txn: StoreTransaction, batch_df: DataFrame) -> None:
        check_and_record_index_config(txn, settings.chunking, settings.models)
        newer_records = _filter_newer_than_indexed(txn, get_latest_records(batch_df))
        documents = build_page_rows(newer_records, "record_id").withColumnRenamed(
            "id", "document_id"
        )
        chunks = chunk_documents(documents, settings.chunking, "record_id").withColumns(
            {
                "built_at": now(),
                "embedding": settings.models.encoder.encode(prepend_title()),
            }
        )
        run_concurrently(
            txn.spark,
            lambda: logs.ARRIVED_CHUNKS.append(txn, chunks),
            lambda: logs.ARRIVED_RECORDS.append(txn, newer_records),
        )

    def merge_logs(txn: StoreTransaction) -> None:
        if logs.ARRIVED_RECORDS.name in txn:
            latest = deduplicate_pages(logs.ARRIVED_RECORDS.take(txn))
            pending_chunks = logs.ARRIVED_CHUNKS.take(txn)
            chunks = lookup_join(
                pending_chunks, latest.select("record_id"), "record_id", "left_semi"
            )
            page_ids = latest.select(col("id").alias("document_id"))
            chunk_texts = chunks.select(*pending_chunks.drop("embedding").columns)
            run_concurrently(
                txn.spark,
                lambda: replace_pages(
                    txn, page_ids, chunk_texts, to_vector_rows(chunks, "record_id")
                ),
                lambda: merge(txn, tables.INDEXED_RECORDS, latest, ["id"]),
            )

    return StreamJob("refresh_index", landed, process_batch, merge_logs, merge_every)


def count_edits(landed: DataFrame) -> StreamJob:
    """Maintain ``daily_edits`` incrementally from the ``EDIT_COLUMNS`` of landed pages."""
    day = utc_day(parse_instant(col("version.when")))
    dated_records = with_columns_evaluated_once(landed, day=day).dropna(
        subset=["id", "day"]
    )
    # Emit an extra null-version row per record so edit and page counts share one deduplication state.
    versions = array(zeroifnull("version.number"), lit(None))
    page_versions = dated_records.select(
        "space_key", "day", "id", explode(versions).alias("version")
    )
    counts = (
        deduplicate_stream(page_versions, *page_versions.columns)
        .groupBy("space_key", "day")
        .agg(
            count("version").alias("edits"),
            count_if(isnull("version")).alias("pages"),
            count_if(col("version") == 1).alias("new_pages"),
        )
    )
    append = logs.EDIT_COUNTS.append
    compact_log = logs.EDIT_COUNTS.reducing_to(daily_edits)
    return StreamJob(
        "count_edits", counts, append, compact_log, stateful=True, output_mode="update"
    )


def daily_edits(store: StoreSnapshot) -> DataFrame:
    """Return the counts of distinct versions, pages and new pages per space and edit date."""
    # Running counts never decrease, so the maximum is the latest value.
    max_counts = (
        F.max(column).alias(column) for column in ("edits", "pages", "new_pages")
    )
    return logs.EDIT_COUNTS.read(store).groupBy("space_key", "day").agg(*max_counts)


def _get_latest_listed_pages(pages: DataFrame) -> DataFrame:
    return first_per_key(pages, ["id"], [desc("response_id"), desc("position")])


def _filter_newer_than_indexed(store: StoreSnapshot, records: DataFrame) -> DataFrame:
    merged = read_bucketed_columns(
        store, tables.INDEXED_RECORDS, logs.ARRIVED_RECORDS.columns
    )
    indexed = merged.union(logs.ARRIVED_RECORDS.read(store)).select(
        col("id").alias("indexed_id"), struct(*RECENCY_COLUMNS).alias("indexed")
    )
    is_stale = (col("id") == col("indexed_id")) & (
        struct(*RECENCY_COLUMNS) <= col("indexed")
    )
    return records.join(indexed, is_stale, "left_anti")
