"""Parse page records and build the page, edge and child tables from them.

A page record has every page table column except ``content``, which is expensive to compute and is
added only after deduplication. It also has ``path``: the ids of all listed ancestors, starting at
the root, with null for any missing id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    equal_null,
    expr,
    isnotnull,
    isnull,
    posexplode,
    when,
)

from wikiloom.functions.instants import parse_instant
from wikiloom.functions.markup import html_to_text
from wikiloom.operators.relational import first_per_key, lookup_join
from wikiloom.sources import schemas

EDGE_KEY = ("page_id", "ancestor_id")
# Sort key for a page's landed records. Higher values are more recent.
RECENCY_COLUMNS = ("load_id", "version", "record_id")

_HAS_ID_AND_TITLE = "a -> a.id != '' AND a.title != ''"


def with_derived_columns(records: DataFrame) -> DataFrame:
    """Add ``parent_id`` and ``created``. The wiki only timestamps a page's current version."""
    return records.selectExpr(
        "*", "try_element_at(ancestors, -1).id AS parent_id", "updated AS created"
    )


def parse_landed_records(landed: DataFrame) -> DataFrame:
    """Parse landed pages with a non-null id into page records, keeping load and record ids."""
    return _to_page_records(_flatten_pages_with_id(landed))


def get_latest_records(landed: DataFrame) -> DataFrame:
    """Return the latest record for each page, parsed as in ``parse_landed_records``."""
    return _to_page_records(deduplicate_pages(_flatten_pages_with_id(landed)))


def deduplicate_pages(records: DataFrame) -> DataFrame:
    """Keep the latest row per page by ``RECENCY_COLUMNS``. A null ``load_id`` sorts as oldest."""
    return first_per_key(records, ["id"], [desc(column) for column in RECENCY_COLUMNS])


def deduplicate_per_load(records: DataFrame) -> DataFrame:
    """Keep the latest record per page within each load."""
    return first_per_key(
        records, ["id", "load_id"], [desc("version"), desc("record_id")]
    )


def with_ancestor_levels(records: DataFrame) -> DataFrame:
    """Add ``level`` to landed records' ancestors: the 1-based position in the unfiltered list."""
    ancestors_sql = """transform(
        nvl(listed_ancestors, array()),
        (a, place) -> named_struct('level', bigint(place + 1), 'title', a.title, 'id', a.id)
    )"""
    return records.withColumn(
        "ancestors", expr(f"filter({ancestors_sql}, {_HAS_ID_AND_TITLE})")
    )


def build_page_rows(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert records to the page table schema, followed by ``extra_columns``."""
    with_content = records.withColumn("content", html_to_text(col("content_html")))
    return with_content.select(*schemas.PAGES_SCHEMA.names, *extra_columns)


def edges(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one edge per record and ancestor with an id. Skipped ancestors leave gaps in levels."""
    ancestors = records.select(
        col("id").alias("page_id"),
        posexplode("path").alias("place", "ancestor_id"),
        *extra_columns,
    )
    level = (col("place") + 1).cast("long").alias("level")
    return ancestors.filter(isnotnull("ancestor_id")).select(
        *EDGE_KEY, level, *extra_columns
    )


def keep_min_level_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges that differ only in ``level``, keeping the minimum."""
    group_columns = [column for column in edges.columns if column != "level"]
    return (
        edges.groupBy(*group_columns)
        .agg(F.min("level").alias("level"))
        .select(*edges.columns)
    )


def get_latest_edges(landed: DataFrame) -> DataFrame:
    """Return the latest edge for each page-ancestor pair seen in any load."""
    all_edges = edges(parse_landed_records(landed), "load_id")
    return first_per_key(all_edges, EDGE_KEY, [desc("load_id"), asc("level")])


def diff_edges(hierarchy: DataFrame, records: DataFrame) -> DataFrame:
    """Return the edge inserts, deletes and level updates that sync each page with its record.

    Expects one record per page.
    """
    page_ids = records.select(col("id").alias("page_id"))
    old = lookup_join(hierarchy, page_ids, "page_id", "left_semi").withColumnRenamed(
        "level", "old_level"
    )
    new = keep_min_level_edges(edges(records)).withColumnRenamed("level", "new_level")
    action = (
        when(isnull("old_level"), "added")
        .when(isnull("new_level"), "removed")
        .otherwise("shifted")
    )
    return (
        old.join(new, list(EDGE_KEY), "full")
        .filter(~equal_null("old_level", "new_level"))
        .select(*EDGE_KEY, action.alias("action"), "old_level", "new_level")
    )


def explode_ancestors(pages: DataFrame) -> DataFrame:
    """Explode ``ancestors`` into a child table with a 0-based ``list_index``."""
    return _explode_list_column(pages, "ancestors").select(
        "page_id", "list_index", col("element.id").alias("ancestor_id"), "element.title"
    )


def explode_labels(pages: DataFrame) -> DataFrame:
    """Explode ``labels`` into a child table with a 0-based ``list_index``."""
    return _explode_list_column(pages, "labels").withColumnRenamed("element", "label")


def _explode_list_column(pages: DataFrame, column: str) -> DataFrame:
    elements = posexplode(column).alias("list_index", "element")
    exploded = pages.select(col("id").alias("page_id"), elements)
    return exploded.withColumn("list_index", col("list_index").cast("long"))


def _flatten_pages_with_id(landed: DataFrame) -> DataFrame:
    """Flatten pages with a non-null id so queries read and shuffle only the fields they use."""
    return landed.filter("id IS NOT NULL").selectExpr(
        *("record_id", "load_id", "fetched_at", "space_key", "id", "title"),
        "body.storage.value AS markup",
        "ancestors AS listed_ancestors",
        "coalesce(space.name, '') AS space_name",
        "metadata.labels.results.name AS listed_labels",
        "coalesce(version.number, 0) AS version",
        "version.`when` AS version_time",
    )


def _to_page_records(flattened: DataFrame) -> DataFrame:
    with_lists = flattened.selectExpr(
        "*",
        "coalesce(markup, '') AS content_html",
        f"filter(nvl(listed_ancestors, array()), {_HAS_ID_AND_TITLE}) AS ancestors",
        "transform(nvl(listed_ancestors.id, array()), step -> if(step = '', NULL, step)) AS path",
        "filter(nvl(listed_labels, array()), name -> name != '') AS labels",
    )
    updated = parse_instant(col("version_time"))
    return with_derived_columns(with_lists.withColumn("updated", updated))
