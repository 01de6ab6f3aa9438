"""Queries that upsert landed loads into the store and report the resulting changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit
from pyspark.sql.types import StructType

from wikiloom.operators import history, pages
from wikiloom.plans import backlog, tables
from wikiloom.plans.loading import apply_edge_changes, load, merge_edges, merge_pages
from wikiloom.queries.inputs import open_seeded_store
from wikiloom.session import run_concurrently
from wikiloom.sources import schemas
from wikiloom.sources.inputs import read_table, read_tables
from wikiloom.sources.scratch import stage
from wikiloom.sources.store import Store


def pages_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the latest landed record of each page into the page table, keyed by id.

    Returns the merged table. A landed page overwrites the stored row even if its version is lower.
    Pages that appear in no load are retained with a null ``load_id``.
    """
    store = open_seeded_store(spark, data_dir, output, tables.PAGES, copy=True)
    latest = pages.get_latest_records(read_table(spark, data_dir, "landed_pages"))
    with store.update() as update:
        merged = merge_pages(update, pages.build_page_rows(latest, "load_id"))
    return merged.select(
        *("id", "title", "content", "parent_id", "space_key", "space_name"),
        *("labels", "version", "updated", "load_id"),
    )


def hierarchy_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert all landed edges into the hierarchy table. Moved pages keep their stale edges.

    Returns the merged table, with the latest load that contained each edge. Use
    ``hierarchy_replace_edges`` to also delete stale edges.
    """
    store = open_seeded_store(spark, data_dir, output, tables.HIERARCHY, copy=True)
    with store.update() as update:
        return merge_edges(
            update, pages.get_latest_edges(read_table(spark, data_dir, "landed_pages"))
        )


def hierarchy_replace_edges(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Replace each landed page's edges with those of its latest record and return the changes.

    Without this, a moved page would still appear under its former ancestors. Each change is
    ``added``, ``removed`` or ``shifted`` (to another level).
    """
    store = open_seeded_store(spark, data_dir, output, tables.HIERARCHY)
    hierarchy = store.read(tables.HIERARCHY)
    latest = pages.get_latest_records(read_table(spark, data_dir, "landed_pages"))
    changes = stage(pages.diff_edges(hierarchy, latest))
    with store.update() as update:
        apply_edge_changes(update, changes)
    return changes


def ingest_schema_recovery(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compare schema evolution for a load that adds a nullable versus a non-nullable column.

    A nullable column is added to the schema. A non-nullable column cannot be backfilled, so the
    tables are reloaded without the existing rows. Each scenario runs against its own store.
    """
    landed = read_table(spark, data_dir, "landed_pages")
    loaded_pages, loaded_edges = run_concurrently(
        spark,
        lambda: stage(pages.build_page_rows(pages.get_latest_records(landed))),
        lambda: stage(pages.get_latest_edges(landed).drop("load_id")),
    )

    def run_scenario(scenario: str, declared_schema: StructType) -> DataFrame:
        scenario_dir = output and f"{output}/{scenario}"
        store = open_seeded_store(
            spark, data_dir, scenario_dir, tables.PAGES, tables.HIERARCHY
        )
        load(
            store, loaded_pages, loaded_edges, declared_schema, reload_on_conflict=True
        )
        html_chars = length("content_html").cast("long").alias("html_chars")
        return store.read(tables.PAGES).select(
            lit(scenario).alias("scenario"), "id", "title", "version", html_chars
        )

    optional_df, required_df = run_concurrently(
        spark,
        partial(run_scenario, "optional", schemas.PAGES_SCHEMA),
        partial(
            run_scenario,
            "required",
            schemas.mark_non_nullable(schemas.PAGES_SCHEMA, "content_html"),
        ),
    )
    return optional_df.unionByName(required_df)


def ingest_nested_fields(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert loads with a new nested ancestor field, evolving the page schema without a reload.

    Returns the merged table. ``level`` is populated for the ancestors of loaded pages. The
    ancestors of all other pages are unchanged, with a null ``level``.
    """
    store = open_seeded_store(spark, data_dir, output, tables.PAGES, copy=True)
    latest = pages.get_latest_records(read_table(spark, data_dir, "landed_pages"))
    with store.update() as update:
        merged = merge_pages(
            update, pages.build_page_rows(pages.with_ancestor_levels(latest), "load_id")
        )
    return merged.select("id", "title", "ancestors", "parent_id", "version", "load_id")


def ingest_backlog_restart(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply the landed loads in order, restarting during the last, and return a per-load report.

    The job stops between the page write and the edge write, then resumes from persisted state only.
    The report has one row per load and matches that of an uninterrupted run.
    """
    landed = read_table(spark, data_dir, "landed_pages")
    store = open_seeded_store(spark, data_dir, output, tables.PAGES, tables.HIERARCHY)
    last_load_id = landed.agg(F.max("load_id")).first()[0]
    backlog.process_backlog(
        store, landed, should_stop=lambda load_id: load_id == last_load_id
    )
    reopened_store = Store(spark, str(store.root))
    backlog.process_backlog(reopened_store, landed)
    return backlog.finished_loads(reopened_store)


def page_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which pages the upsert would insert, edit, rename, move or revert.

    Returns one row per stored or landed page, classified as ``new``, ``unseen`` (in no load), or
    ``newer``, ``older`` or ``same`` by version. Nothing is written.
    """
    return history.build_change_feed(
        *read_tables(spark, data_dir, "stored_pages", "landed_pages")
    )


def page_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each page, with validity ranges expressed in loads.

    The tracked attributes are version, title and body. A state is valid from the load where it
    first appears until the load that changes it; loads that omit the page do not close the range.
    """
    return history.build_version_history(read_table(spark, data_dir, "landed_pages"))


def page_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages whose space, parent or a higher ancestor changed between two loads.

    Returns one row per move, with the load that detected it, classified by its largest change.
    """
    return history.moves(read_table(spark, data_dir, "landed_pages"))
