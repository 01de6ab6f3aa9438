"""Incrementally refresh a store without converting, chunking and encoding the whole wiki again.

Changes are detected from IDs and digests before any text is processed. Changed tables are written
once, and unchanged tables are skipped. Pages, edges, chunks and vectors are bucketed so that later
refreshes can carry over their unchanged rows without a shuffle.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wikiloom.operators.documents import pages_to_documents, kept_chunks, rechunk
from wikiloom.operators.pages import (
    EDGE_KEY,
    edges,
    keep_min_level_edges,
    build_page_rows,
)
from wikiloom.operators.records import filter_accepted
from wikiloom.operators.relational import digest, lookup_join, exclude_ids
from wikiloom.plans import tables
from wikiloom.plans.embed import check_encoder, encode_pending_chunks, upsert_vectors
from wikiloom.plans.ingest import Crawl, land_items, deduplicate_items
from wikiloom.plans.loading import merge_pages
from wikiloom.plans.merging import merge, refresh_derived_table
from wikiloom.plans.page_index import (
    drop_vectors,
    record_chunking,
    has_chunking_changed,
)
from wikiloom.plans.purge import find_unlisted_pages
from wikiloom.session import run_concurrently
from wikiloom.settings import DEFAULT_SETTINGS, ChunkingConfig, ModelConfig, Settings
from wikiloom.sources import schemas
from wikiloom.sources.scratch import stage_and_count
from wikiloom.sources.store import Store, StoreTransaction

# A page's ``content`` is derived from these columns.
_CRAWLED_COLUMNS = [name for name in schemas.PAGES_SCHEMA.names if name != "content"]


class RefreshResult(NamedTuple):
    """The ``chunk_id`` values of the chunks that a refresh rebuilt and of those it encoded."""

    rebuilt: DataFrame
    encoded: DataFrame


def refresh(
    crawl: Crawl, store: Store, settings: Settings = DEFAULT_SETTINGS
) -> RefreshResult:
    """Load a crawl, remove pages confirmed as deleted, and reprocess only what has changed.

    All tables are committed atomically, and each step derives its work from table state alone. A
    failed run can therefore be retried, and pages loaded by other jobs are picked up. Changing the
    chunk size rechunks every page. Vectors of deleted or rebuilt chunks are also removed from the
    inactive vector tables.
    """
    check_encoder(store, tables.VECTORS, settings.models.signature)
    items = land_items(store, crawl)
    # A short response mid-crawl may have skipped pages, so delete nothing from that space.
    gap_free_audit = crawl.audit().filter(col("short_responses") == 0)
    unlisted_pages = find_unlisted_pages(
        store.read(tables.PAGES), gap_free_audit, items.select("id")
    )
    deleted, deleted_count = stage_and_count(unlisted_pages.select("id"))
    with store.update() as txn:
        run_concurrently(
            store.spark,
            lambda: _refresh_pages(txn, items, deleted if deleted_count else None),
            lambda: _refresh_hierarchy(txn, items, deleted if deleted_count else None),
        )
        rebuilt = _refresh_chunks(txn, settings.chunking)
        return RefreshResult(rebuilt, _refresh_vectors(txn, settings.models))


def _refresh_pages(
    txn: StoreTransaction, items: DataFrame, deleted: DataFrame | None
) -> None:
    item_key = ["response_id", "position"]
    stored = (
        txn.read(tables.PAGES).to(schemas.PAGES_SCHEMA).select(digest(_CRAWLED_COLUMNS))
    )
    crawled = deduplicate_items(
        items.select("id", "version", "reason", *item_key, digest(_CRAWLED_COLUMNS))
    )
    changed, changed_count = stage_and_count(
        crawled.join(stored, "digest", "left_anti").select(*item_key)
    )
    if changed_count or deleted is not None:
        pages = build_page_rows(items.join(changed, item_key, "left_semi"))
        merge_pages(txn, pages, child_tables=True, deleted=deleted)


def _refresh_hierarchy(
    txn: StoreTransaction, items: DataFrame, deleted: DataFrame | None
) -> None:
    """Merge edge changes. An edge listed in the crawl is kept even if its ancestor is deleted."""
    stored = txn.read(tables.HIERARCHY)
    retained = stored if deleted is None else exclude_ids(stored, deleted, *EDGE_KEY)
    crawled = keep_min_level_edges(edges(filter_accepted(items)))
    changed, changed_count = stage_and_count(
        crawled.join(retained, crawled.columns, "left_anti")
    )
    if changed_count or deleted is not None:
        deleted_edges = (
            None if deleted is None else _find_incident_edges(stored, deleted)
        )
        merge(txn, tables.HIERARCHY, changed, EDGE_KEY, deleted=deleted_edges)


def _find_incident_edges(hierarchy: DataFrame, page_ids: DataFrame) -> DataFrame:
    own_edges, descendant_edges = (
        lookup_join(hierarchy, page_ids.toDF(column), column, "left_semi").select(
            *EDGE_KEY
        )
        for column in EDGE_KEY
    )
    return own_edges.union(descendant_edges)


def _refresh_chunks(txn: StoreTransaction, chunking: ChunkingConfig) -> DataFrame:
    documents = pages_to_documents(txn.read(tables.PAGES))
    previous_documents = txn.read(tables.DOCUMENTS) if tables.DOCUMENTS in txn else None
    if previous_documents is None or _tables_differ(
        documents.drop("word_count"), previous_documents
    ):
        documents = txn.replace(tables.DOCUMENTS, documents)
    chunking_changed = has_chunking_changed(txn, chunking)
    record_chunking(txn, chunking)
    result = rechunk(
        documents,
        txn.read(tables.CHUNKS),
        chunking,
        previous_documents,
        chunking_changed,
    )
    (rebuilt, rebuilt_count), (removed, removed_count) = run_concurrently(
        txn.spark,
        lambda: stage_and_count(result.rebuilt),
        lambda: stage_and_count(result.removed_ids),
    )
    if rebuilt_count or removed_count:
        run_concurrently(
            txn.spark,
            lambda: refresh_derived_table(
                txn, tables.CHUNKS, rebuilt, result.kept_document_ids, kept_chunks
            ),
            lambda: txn.replace(tables.REMOVED_CHUNKS, removed),
        )
    if removed_count:
        drop_vectors(txn, removed, spare=tables.VECTORS)
    return rebuilt.select("chunk_id")


def _refresh_vectors(txn: StoreTransaction, models: ModelConfig) -> DataFrame:
    chunks = txn.read(tables.CHUNKS)
    vectors = txn.read(tables.VECTORS)
    encoded = encode_pending_chunks(txn, models)
    # Ignore no-op repairs: text that encodes to a zero vector stays invalid on every retry.
    vector_digest = digest(["chunk_id", "embedding"])
    changes = encoded.select("chunk_id", "action", vector_digest).join(
        vectors.select(lit("repaired").alias("action"), vector_digest),
        ["action", "digest"],
        "left_anti",
    )
    changed_ids, changed_count = stage_and_count(changes.select("chunk_id"))
    if changed_count or vectors.count() != chunks.select("chunk_id").distinct().count():
        upsert_vectors(txn, encoded)
    return changed_ids


def _tables_differ(incoming: DataFrame, stored: DataFrame) -> bool:
    """Return whether the tables differ on the columns of ``incoming``. Assumes no duplicate rows."""
    digests = incoming.select(digest(incoming.columns)).union(
        stored.select(digest(incoming.columns))
    )
    return not digests.groupBy("digest").count().filter("count = 1").isEmpty()
