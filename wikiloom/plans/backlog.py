"""Process a backlog of landed loads sequentially, saving progress so an interrupted run can resume.

Each load appends only its own rows to the store, so its cost does not scale with the size of the
wiki. The page and hierarchy tables are rewritten once, after the last load. Until then,
``read_current_pages`` and ``read_current_hierarchy`` return them with the loads so far applied.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    when,
)

from wikiloom.operators.pages import (
    EDGE_KEY,
    edges,
    parse_landed_records,
    keep_min_level_edges,
    deduplicate_per_load,
    build_page_rows,
)
from wikiloom.operators.relational import first_per_key, upsert
from wikiloom.plans import tables
from wikiloom.plans.loading import merge_edges, merge_pages
from wikiloom.session import run_concurrently
from wikiloom.sources import schemas
from wikiloom.sources.inputs import create_local_df
from wikiloom.sources.scratch import scratch_scope, stage
from wikiloom.sources.store import Store, StoreTransaction

logger = logging.getLogger(__name__)

_LOAD_REPORT_SCHEMA = """
    load_id long, records long, rejected long, pages_inserted long, pages_replaced long,
    edges_inserted long, pages_after long, edges_after long
"""
_LAST_FINISHED_KEY = "backlog.last_finished"
_PENDING_KEY = "backlog.pending"
# Defer text extraction so it runs only on the latest record for each page.
_RECORD_COLUMNS = [name for name in schemas.PAGES_SCHEMA.names if name != "content"]


def process_backlog(
    store: Store,
    landed_df: DataFrame,
    should_stop: Callable[[int], bool] = lambda load_id: False,
) -> bool:
    """Apply the loads after the last finished one in order, and return whether all completed.

    Each load has two steps, pages and then edges, and each step is committed atomically with its
    progress marker. ``should_stop`` is checked between the two. After a stop or a crash, the next
    run resumes without repeating or skipping a step.
    """
    last_finished_id = store.progress(_LAST_FINISHED_KEY)
    pending_df = (
        landed_df
        if last_finished_id is None
        else landed_df.filter(col("load_id") > last_finished_id)
    )
    records_df = parse_landed_records(pending_df)
    with scratch_scope(store.spark):
        # Partition the backlog by load_id once to avoid a full scan for each load.
        pages_df, edges_df, load_counts = run_concurrently(
            store.spark,
            lambda: stage(
                deduplicate_per_load(records_df).select(*_RECORD_COLUMNS, "load_id"),
                "load_id",
            ),
            lambda: stage(
                keep_min_level_edges(edges(records_df, "load_id")), "load_id"
            ),
            lambda: _count_by_load(pending_df),
        )
        for report in _build_load_reports(store, pages_df, edges_df, load_counts):
            load_id = report["load_id"]
            if store.progress(_PENDING_KEY) != load_id:
                with store.update() as transaction:
                    add_pages(transaction, pages_df.filter(col("load_id") == load_id))
                    transaction.save_progress(_PENDING_KEY, load_id)
                if should_stop(load_id):
                    return False
            _finish_load(store, edges_df.filter(col("load_id") == load_id), report)
            logger.info("Finished load %d", load_id)
    _consolidate_loads(store)
    return True


def add_pages(transaction: StoreTransaction, records_df: DataFrame) -> None:
    transaction.append(tables.LOADED_PAGES, records_df)


def add_edges(transaction: StoreTransaction, edges_df: DataFrame) -> None:
    transaction.append(tables.LOADED_EDGES, edges_df)


def read_current_pages(store: Store) -> DataFrame:
    """Return the page table with all loads so far applied, even if the backlog is unfinished."""
    return _read_current_table(
        store, tables.PAGES, tables.LOADED_PAGES, _read_loaded_pages, ["id"]
    )


def read_current_hierarchy(store: Store) -> DataFrame:
    """Return the hierarchy table with all loads so far applied, even if the backlog is unfinished."""
    return _read_current_table(
        store, tables.HIERARCHY, tables.LOADED_EDGES, _read_loaded_edges, EDGE_KEY
    )


def finished_loads(store: Store) -> DataFrame:
    """Return the record, page and edge counts for each finished load."""
    if tables.FINISHED_LOADS in store:
        return store.read(tables.FINISHED_LOADS)
    return create_local_df(store.spark, [], _LOAD_REPORT_SCHEMA)


def _count_by_load(landed_df: DataFrame) -> list[Row]:
    counts_df = landed_df.groupBy("load_id").agg(
        count("*").alias("records"),
        count_if(isnull("id")).alias("rejected"),
        count_distinct("id").alias("pages"),
    )
    return sorted(counts_df.collect())


def _build_load_reports(
    store: Store, pages: DataFrame, edges: DataFrame, load_counts: list[Row]
) -> list[dict]:
    new_page_counts, new_edge_counts = run_concurrently(
        store.spark,
        lambda: _count_new_keys_by_load(
            store, (tables.PAGES, tables.LOADED_PAGES), pages, ["id"]
        ),
        lambda: _count_new_keys_by_load(
            store, (tables.HIERARCHY, tables.LOADED_EDGES), edges, EDGE_KEY
        ),
    )
    pages_after = new_page_counts.get(None, 0)
    edges_after = new_edge_counts.get(None, 0)
    reports = []
    for load in load_counts:
        pages_inserted = new_page_counts.get(load.load_id, 0)
        edges_inserted = new_edge_counts.get(load.load_id, 0)
        pages_after = pages_after + pages_inserted
        edges_after = edges_after + edges_inserted
        metrics = {
            "pages_inserted": pages_inserted,
            "pages_replaced": load.pages - pages_inserted,
            "edges_inserted": edges_inserted,
            "pages_after": pages_after,
            "edges_after": edges_after,
        }
        reports.append(load.asDict() | metrics)
    return reports


def _count_new_keys_by_load(
    store: Store,
    table_names: tuple[str, str],
    pending_df: DataFrame,
    keys: Sequence[str],
) -> dict[int | None, int]:
    """Count the keys first seen in each pending load. Existing keys are counted under ``None``."""
    base_table, staging_table = table_names
    existing_dfs = [store.read(base_table)] if base_table in store else []
    if staging_table in store:
        existing_dfs.append(
            store.read(staging_table).filter(
                col("load_id") <= store.progress(_LAST_FINISHED_KEY)
            )
        )
    keys_df = pending_df.select(*keys, "load_id")
    for existing_df in existing_dfs:
        keys_df = keys_df.unionByName(
            existing_df.select(*keys), allowMissingColumns=True
        )
    first_load_id = when(bool_and(isnotnull("load_id")), F.min("load_id")).alias(
        "first"
    )
    return dict(
        keys_df.groupBy(*keys).agg(first_load_id).groupBy("first").count().collect()
    )


def _finish_load(store: Store, edges_df: DataFrame, report: dict) -> None:
    report_df = create_local_df(store.spark, [report], _LOAD_REPORT_SCHEMA)
    with store.update() as transaction:
        run_concurrently(
            store.spark,
            lambda: add_edges(transaction, edges_df),
            lambda: transaction.append(tables.FINISHED_LOADS, report_df),
        )
        transaction.save_progress(_LAST_FINISHED_KEY, report["load_id"])


def _consolidate_loads(store: Store) -> None:
    if tables.LOADED_EDGES in store:
        with store.update() as transaction:
            run_concurrently(
                store.spark,
                lambda: merge_pages(transaction, _read_loaded_pages(store)),
                lambda: merge_edges(transaction, _read_loaded_edges(store)),
            )
            transaction.drop(tables.LOADED_PAGES)
            transaction.drop(tables.LOADED_EDGES)


def _read_loaded_pages(store: Store) -> DataFrame:
    latest_df = first_per_key(
        store.read(tables.LOADED_PAGES), ["id"], [desc("load_id")]
    )
    return build_page_rows(latest_df, "load_id")


def _read_loaded_edges(store: Store) -> DataFrame:
    return first_per_key(store.read(tables.LOADED_EDGES), EDGE_KEY, [desc("load_id")])


def _read_current_table(
    store: Store,
    base_table: str,
    staging_table: str,
    read_latest: Callable[[Store], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    if staging_table not in store:
        return store.read(base_table)
    return (
        upsert(store.read(base_table), read_latest(store), keys)
        if base_table in store
        else read_latest(store)
    )
