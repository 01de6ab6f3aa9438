"""Purge pages that were deleted from the wiki. Loads never delete rows, so this is a separate job."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from wikiloom.operators.relational import lookup_join
from wikiloom.plans import tables
from wikiloom.plans.ingest import Crawl, parse_items
from wikiloom.plans.merging import delete
from wikiloom.plans.page_index import drop_vectors
from wikiloom.session import run_concurrently
from wikiloom.sources.scratch import stage
from wikiloom.sources.store import Store

# The columns in each table that reference a page ID.
_PAGE_ID_COLUMNS = {
    tables.PAGES: ("id",),
    tables.PAGE_ANCESTORS: ("page_id",),
    tables.PAGE_LABELS: ("page_id",),
    tables.HIERARCHY: ("page_id", "ancestor_id"),
    tables.DOCUMENTS: ("document_id",),
    tables.CHUNKS: ("document_id",),
    tables.DOCUMENT_INDEX: ("chunk_id",),
}


def find_unlisted_pages(
    pages: DataFrame, audit: DataFrame, listed_ids: DataFrame
) -> DataFrame:
    """Return pages missing from ``listed_ids`` in spaces that the audit shows as fully crawled."""
    complete_spaces = audit.filter(
        (col("outcome") == "complete") & (col("unread_offsets") == 0)
    )
    candidates = lookup_join(
        pages.select("id", "space_key"), complete_spaces, "space_key", "left_semi"
    )
    return candidates.join(listed_ids.distinct(), "id", "left_anti")


def find_deleted_pages(
    pages: DataFrame, crawl: Crawl, cautious: bool = True
) -> DataFrame:
    """Return pages that the crawl no longer lists. Enveloped or untitled items count as listed.

    If ``cautious`` is set, exclude spaces with a short response mid-crawl, because pagination may
    have skipped pages.
    """
    audit = crawl.audit().filter("short_responses = 0") if cautious else crawl.audit()
    return find_unlisted_pages(pages, audit, parse_items(crawl.elements()).select("id"))


def purge(store: Store, crawl: Crawl, cautious: bool = True) -> DataFrame:
    """Remove deleted pages with their edges and chunks, and return purged row counts per page.

    Their vectors are removed from every vector table, regardless of encoder or index.
    """
    deleted = stage(find_deleted_pages(store.read(tables.PAGES), crawl, cautious))
    page_chunks = store.read(tables.CHUNKS).select(
        col("document_id").alias("id"), "chunk_id"
    )
    deleted_chunks = stage(
        lookup_join(page_chunks, deleted, "id", "left_semi").distinct()
    )
    vectors = store.read(tables.VECTORS)
    report = _count_purged_rows(
        deleted, store.read(tables.HIERARCHY), deleted_chunks, vectors
    )

    with store.update() as txn:

        def delete_from(table: str) -> None:
            delete(txn, table, deleted.select("id"), *_PAGE_ID_COLUMNS[table])

        run_concurrently(
            store.spark,
            lambda: drop_vectors(txn, deleted_chunks.select("chunk_id")),
            *(
                partial(delete_from, table)
                for table in _PAGE_ID_COLUMNS
                if table in store
            ),
        )
    return report


def _count_purged_rows(
    deleted: DataFrame,
    hierarchy: DataFrame,
    deleted_chunks: DataFrame,
    vectors: DataFrame,
) -> DataFrame:
    kinds = ("own_edges", "descendant_edges", "chunks", "vectors")
    edge_endpoints = hierarchy.select("page_id", "ancestor_id").toDF(
        "own_edges", "descendant_edges"
    )
    purged_counts = (
        edge_endpoints.unpivot([], None, "kind", "id")
        .union(deleted_chunks.select(lit("chunks"), "id"))
        .union(
            lookup_join(vectors, deleted_chunks, "chunk_id").select(
                lit("vectors"), "id"
            )
        )
        .groupBy("id")
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in kinds))
    )
    return deleted.join(purged_counts, "id", "left").fillna(0)
