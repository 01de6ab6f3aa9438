"""Merging a batch of pages and edges into the store."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wikiloom.operators.evolution import SchemaConflict
from wikiloom.operators.pages import EDGE_KEY, explode_ancestors, explode_labels
from wikiloom.plans import tables
from wikiloom.plans.merging import merge
from wikiloom.session import run_concurrently
from wikiloom.sources.store import Store, StoreTransaction

logger = logging.getLogger(__name__)


def load(
    store: Store,
    pages: DataFrame,
    edges: DataFrame,
    page_schema: StructType | None = None,
    drop_existing: bool = False,
    reload_on_conflict: bool = False,
) -> bool:
    """Upsert pages and edges, each already unique by key, and rebuild the pages' child tables.

    ``page_schema`` can declare non-nullable columns. ``drop_existing`` discards existing rows
    first; ``reload_on_conflict`` does so only on a schema conflict. All tables are committed
    atomically, so a failure leaves the store unchanged. Returns whether existing rows were kept.
    """
    try:
        with store.update() as update:
            if drop_existing:
                update.drop(tables.PAGES)
                update.drop(tables.HIERARCHY)
            run_concurrently(
                store.spark,
                lambda: merge_pages(update, pages, page_schema, child_tables=True),
                lambda: merge_edges(update, edges),
            )
    except SchemaConflict as conflict:
        if not reload_on_conflict:
            raise
        logger.warning("Reloading pages and hierarchy from scratch: %s", conflict)
        return load(store, pages, edges, page_schema, drop_existing=True)
    return not drop_existing


def merge_pages(
    update: StoreTransaction,
    pages: DataFrame,
    page_schema: StructType | None = None,
    child_tables: bool = False,
    deleted: DataFrame | None = None,
) -> DataFrame:
    """Upsert pages by ID and return the updated table.

    Incoming pages overwrite stored ones regardless of version. Other pages are kept unless their
    IDs are in ``deleted``. The child tables are rebuilt if they exist or ``child_tables`` is set.
    """
    merged = merge(update, tables.PAGES, pages, ["id"], page_schema, deleted)
    if child_tables or tables.PAGE_ANCESTORS in update:
        write_child_tables(update, merged)
    return merged


def merge_edges(update: StoreTransaction, edges: DataFrame) -> DataFrame:
    """Upsert edges by page and ancestor, without deleting any, and return the updated table."""
    return merge(update, tables.HIERARCHY, edges, EDGE_KEY)


def apply_edge_changes(update: StoreTransaction, changes: DataFrame) -> DataFrame:
    """Apply inserts, level updates and deletes from ``diff_edges`` and return the updated table."""
    upserts = changes.selectExpr(*EDGE_KEY, "new_level AS level").dropna()
    return merge(
        update, tables.HIERARCHY, upserts, EDGE_KEY, deleted=changes.select(*EDGE_KEY)
    )


def write_child_tables(update: StoreTransaction, pages: DataFrame) -> None:
    update.replace_all(
        {
            tables.PAGE_ANCESTORS: explode_ancestors(pages),
            tables.PAGE_LABELS: explode_labels(pages),
        }
    )
