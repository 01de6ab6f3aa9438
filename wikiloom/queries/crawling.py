"""Crawl the wiki and ingest the results."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when, zeroifnull

from wikiloom.operators.records import find_pages, split_batches
from wikiloom.operators.relational import lookup_join
from wikiloom.operators.typed_tables import ROW_PATH, cells
from wikiloom.plans import resource_merges, tables
from wikiloom.plans.ingest import ingest, land_raw_pages, land_resources
from wikiloom.plans.merging import read_bucketed_columns
from wikiloom.plans.purge import purge
from wikiloom.plans.resources import SPACE_KEY, load_resources, read_resource_tables
from wikiloom.plans.screening import drift_table_name
from wikiloom.queries.inputs import (
    open_seeded_store,
    build_replay_crawl,
    build_replay_server,
)
from wikiloom.settings import DEFAULT_SETTINGS, SchemaDriftPolicy, Settings
from wikiloom.sources.frontier import CrawlFrontier
from wikiloom.sources.inputs import read_table
from wikiloom.sources.store import Store


def crawl_spaces(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Crawl all configured spaces, overwrite the raw page table, and return the elements read.

    Responses are replayed from saved data. Each space is paginated until an offset has an empty
    response or no successful one. Every element read up to then yields a row, even if it is not a
    page.
    """
    raw_pages = land_raw_pages(
        Store(spark, output), build_replay_crawl(spark, data_dir, settings)
    )
    return raw_pages.select(
        "space_key", "start_offset", "position", "response_id", "page_id"
    )


def crawl_resources(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Crawl each configured resource into its own raw table and list all records.

    Each resource has its own path, request parameters and selector. The default resources are
    pages, ancestors and labels. Saved responses are replayed for every endpoint.
    """
    server = build_replay_server(spark, data_dir)
    spaces = read_table(spark, data_dir, "wiki_spaces")
    raw_tables = land_resources(Store(spark, output), settings.source, server, spaces)
    output_columns = (
        "space_key",
        "start_offset",
        "position",
        "response_id",
        "record_key",
    )
    record_dfs = (
        df.select(lit(name).alias("resource"), *output_columns)
        for name, df in raw_tables.items()
    )
    return reduce(DataFrame.union, record_dfs)


def infer_resource_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load each resource into typed parent and child tables inferred from its records.

    Returns one row per written value, held in the ``as_TYPE`` column for its type, plus one for
    each table row with no values. A row path is the record's offset and position, followed by the
    row's index at each level of list nesting.
    """
    store = Store(spark, output)
    spaces = read_table(spark, data_dir, "wiki_spaces")
    load_resources(store, settings.source, build_replay_server(spark, data_dir), spaces)
    cell_dfs = (
        cells(table, SPACE_KEY, ROW_PATH).select(lit(name).alias("table_name"), "*")
        for name, table in read_resource_tables(store).items()
    )
    column_aliases = {SPACE_KEY: "space_key", ROW_PATH: "row_path"}
    return reduce(DataFrame.union, cell_dfs).withColumnsRenamed(column_aliases)


def merge_resource_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the connector's pages, then the crawl, into inferred parent and child tables.

    A record replaces the stored record with the same key, including all child rows. Pages missing
    from the crawl are retained. A column keeps the most frequent type from the load that added it.
    Returns every value in the merged tables, with its record key and index in each enclosing list.
    """
    store = Store(spark, output)
    column_aliases = {
        resource_merges.RECORD_KEY: "record_key",
        SPACE_KEY: "space_key",
        ROW_PATH: "row_path",
    }
    cell_dfs = (
        cells(table, *column_aliases).select(lit(name).alias("table_name"), "*")
        for resource in _merge_connector_and_crawl(store, data_dir, settings)
        for name, table in resource_merges.read_merged_tables(store, resource).items()
    )
    return reduce(DataFrame.union, cell_dfs).withColumnsRenamed(column_aliases)


def export_resource_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconstruct each current record as JSON from the merged typed tables for export.

    Uses the same tables as ``merge_resource_tables``. Raw tables hold only the latest load, so this
    is the only way to get complete records across all loads. Nulls and empty containers are omitted.
    """
    store = Store(spark, output)
    record_dfs = (
        resource_merges.read_merged_records(store, name).select(
            lit(name).alias("resource"), "*"
        )
        for name in _merge_connector_and_crawl(store, data_dir, settings)
    )
    return reduce(DataFrame.union, record_dfs)


def hold_drifting_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge connector pages into the crawl's typed tables, quarantining those with schema drift.

    The crawl defines the schema. A page that needs a new table, column or type is quarantined, and
    its crawled version is retained. ``stored_values`` counts each page's values, or is null if no
    version is stored. Quarantined pages get one row per mismatched location and type.
    """
    store = Store(spark, output)
    spaces = read_table(spark, data_dir, "wiki_spaces")
    page_resources = tuple(
        resource for resource in settings.source.resources if resource.name == "pages"
    )
    source = replace(settings.source, resources=page_resources)
    key = resource_merges.RECORD_KEY
    resource_merges.merge_resources(
        store, source, build_replay_server(spark, data_dir), spaces
    )
    _merge_connector_pages(store, data_dir, SchemaDriftPolicy("hold", "hold", "hold"))
    cell_dfs = (
        cells(table, key)
        for table in resource_merges.read_merged_tables(store, "pages").values()
    )
    cells_by_record = reduce(DataFrame.union, cell_dfs).groupBy(key)
    string_columns = (key, "table_name", "column_name", "value_type", "change")
    drift = read_bucketed_columns(
        store,
        drift_table_name("pages"),
        " string, ".join([*string_columns, "n_values long"]),
    )
    value_counts = cells_by_record.agg(count("column_name").alias("stored_values"))
    return value_counts.join(drift, key, "full").withColumnRenamed(key, "record_key")


def crawl_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stop a crawl after its first wave, resume from the store, and report by space and wave.

    Each row has the wave's ``run``, its number of ``requests`` to the space, how many succeeded
    (``answered``), and the number of ``elements`` returned. The second run skips requests that
    already succeeded and retries the spaces that failed in the first.
    """
    source = settings.source
    spaces = read_table(spark, data_dir, "wiki_spaces")
    if source.space_keys:
        spaces = spaces.filter(col("space_key").isin(*source.space_keys))
    store = Store(spark, output)
    fetch = partial(build_replay_server(spark, data_dir).fetch, source)
    CrawlFrontier(store, source.page_size).advance(spaces, fetch, max_waves=1)
    resumed_frontier = CrawlFrontier(Store(spark, str(store.root)), source.page_size)
    resumed_frontier.advance(spaces, fetch)
    by_wave = resumed_frontier.outcomes().groupBy("space_key", "wave", "run")
    return by_wave.agg(
        count("*").alias("requests"),
        count("result_count").alias("answered"),
        zeroifnull(F.sum("result_count")).alias("elements"),
    )


def crawl_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether each space's crawl completed and where it may have missed pages.

    A ``broken`` crawl reached an offset with no successful response. Short responses mid-crawl
    suggest that the server caps the page size. Non-empty offsets after the stopping point contain
    unread pages.
    """
    return build_replay_crawl(spark, data_dir, settings).audit()


def ingest_crawl(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert one crawl into the page and hierarchy tables and return each page's merge action.

    Each page in the merged table is marked ``inserted``, ``replaced`` or ``kept``, with its edge
    count and sum of edge levels. Nothing is deleted, so the job is safe to rerun.
    """
    store = open_seeded_store(spark, data_dir, output, tables.PAGES, tables.HIERARCHY)
    existing_page_ids = store.read(tables.PAGES).select(
        "id", lit(True).alias("was_stored")
    )
    loaded_page_ids = ingest(
        build_replay_crawl(spark, data_dir, settings), store
    ).page_ids
    edge_stats = (
        store.read(tables.HIERARCHY)
        .groupBy(col("page_id").alias("id"))
        .agg(count("*").alias("edge_count"), F.sum("level").alias("level_sum"))
    )
    actions = loaded_page_ids.join(existing_page_ids, "id", "left").select(
        "id", when(col("was_stored"), "replaced").otherwise("inserted").alias("action")
    )
    return (
        store.read(tables.PAGES)
        .select(
            "id", "title", "content", "parent_id", "space_key", "version", "updated"
        )
        .join(actions, "id", "left")
        .join(edge_stats, "id", "left")
        .fillna({"action": "kept", "edge_count": 0, "level_sum": 0})
    )


def ingest_load_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert one crawl into the page and hierarchy tables and report load metrics by space.

    Each item read is counted once: under its rejection reason, as superseded by another record of
    the same page, or as an inserted or replaced page. Edges are also counted.
    """
    store = open_seeded_store(spark, data_dir, output, tables.PAGES, tables.HIERARCHY)
    return ingest(build_replay_crawl(spark, data_dir, settings), store).by_space


def ingest_full_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Overwrite the stored pages and edges from the crawl and return pages with their edges.

    This removes stale rows, but also loses any space whose crawl failed. A page without edges gets
    one row with a null ancestor.
    """
    store = open_seeded_store(spark, data_dir, output, tables.PAGES, tables.HIERARCHY)
    ingest(build_replay_crawl(spark, data_dir, settings), store, drop_existing=True)
    pages = store.read(tables.PAGES).withColumnRenamed("id", "page_id")
    pages = pages.select("page_id", "title", "space_key", "version")
    edges = store.read(tables.HIERARCHY)
    pages_without_edges = pages.join(
        edges.select("page_id").distinct(), "page_id", "left_anti"
    )
    return lookup_join(edges, pages, "page_id").unionByName(
        pages_without_edges, allowMissingColumns=True
    )


def purge_deleted_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Delete pages missing from a complete crawl so that answers stop citing them.

    Deletes cascade to edges, chunks and vectors, which are counted in one row per deleted page.
    Spaces with an incomplete crawl are skipped, and a page is retained if it moved to another space
    or is listed inside an envelope. The crawl is treated as authoritative: a page is deleted even
    if a short response may have omitted it. The ``purge`` and ``refresh`` commands skip such spaces.
    """
    table_names = (tables.PAGES, tables.HIERARCHY, tables.CHUNKS, tables.VECTORS)
    store = open_seeded_store(spark, data_dir, output, *table_names)
    return purge(store, build_replay_crawl(spark, data_dir, settings), cautious=False)


def _merge_connector_and_crawl(
    store: Store, data_dir: str, settings: Settings
) -> list[str]:
    """Merge the connector's pages and then the crawl; return the resource names."""
    spark, source = store.spark, settings.source
    server = build_replay_server(spark, data_dir)
    spaces = read_table(spark, data_dir, "wiki_spaces")
    _merge_connector_pages(store, data_dir, settings.drift)
    resource_merges.merge_resources(
        store, source, server, spaces, policy=settings.drift
    )
    return sorted({"pages", *(resource.name for resource in source.resources)})


def _merge_connector_pages(
    store: Store, data_dir: str, policy: SchemaDriftPolicy
) -> None:
    items = split_batches(read_table(store.spark, data_dir, "raw_pages", spread=True))
    page_items = find_pages(items, whole=True).filter(isnotnull("found_by"))
    pages = page_items.withColumnsRenamed({"id": "record_key", "page": "record"})
    resource_merges.merge_records(
        store, {"pages": pages}, ["raw_id", "position"], policy=policy
    )
