"""Page hierarchy operators: breadcrumbs, subtree aggregates, inherited labels and roots.

Much of a wiki can sit under one page, so ancestor keys are skewed. Joins on an ancestor therefore
use ``lookup_join``, and subtree totals are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from wikiloom.functions.text import null_to_empty
from wikiloom.operators.relational import first_per_key, lookup_join
from wikiloom.sources.scratch import stage

_BREADCRUMB_SEPARATOR = " > "


def build_breadcrumbs(pages: DataFrame) -> DataFrame:
    """Build each page's path from the root, using its ancestors' current titles."""
    ancestors = _explode_ancestor_distances(pages)
    current_titles = pages.select(
        col("id").alias("ancestor_id"), null_to_empty("title").alias("current")
    )
    title = when(col("current") != "", col("current")).otherwise(
        null_to_empty("listed_title")
    )
    # A page's ancestors are exploded from a single row, so that row bounds the collected list.
    sorted_ancestors = sort_array(
        collect_list(struct("distance", "ancestor_id", "name")), asc=False
    )
    paths = (
        lookup_join(ancestors, current_titles, "ancestor_id", "left")
        .withColumn("name", title)
        .groupBy("id")
        .agg(
            sorted_ancestors.alias("steps"),
            count_if(isnull("current")).alias("missing"),
        )
    )
    return pages.join(paths, "id", "left").select(
        "id",
        concat_ws(_BREADCRUMB_SEPARATOR, "steps.name", null_to_empty("title")).alias(
            "breadcrumb"
        ),
        coalesce(get("steps.ancestor_id", 0), "id").alias("root_id"),
        zeroifnull("missing").alias("missing_ancestors"),
    )


def inherited_labels(pages: DataFrame) -> DataFrame:
    """Return each page's direct and inherited labels, with the nearest page that has each one."""
    direct_labels = pages.select(
        "id", col("id").alias("source_id"), lit(0).alias("distance"), "labels"
    )
    labelled_pages = pages.filter(size("labels") > 0).select(
        col("id").alias("source_id"), "labels"
    )
    ancestors = _explode_ancestor_distances(pages).select(
        "id", col("ancestor_id").alias("source_id"), "distance"
    )
    all_labels = direct_labels.unionByName(
        lookup_join(ancestors, labelled_pages, "source_id")
    ).select(
        "id",
        explode("labels").alias("label"),
        "source_id",
        col("distance").cast("long"),
    )
    return first_per_key(
        all_labels.filter(col("label") != ""), ["id", "label"], [asc("distance")]
    )


def aggregate_subtrees(
    pages: DataFrame, hierarchy: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Aggregate counts and update times over each page and its descendants in ``hierarchy``."""
    chunk_counts = chunks.groupBy(col("document_id").alias("id")).agg(
        count_distinct("chunk_id").alias("chunks")
    )
    edges = hierarchy.filter(col("page_id") != col("ancestor_id"))
    memberships = pages.select("id", col("id").alias("top_id")).union(
        edges.select("page_id", "ancestor_id")
    )
    page_stats = pages.select("id", "updated").join(chunk_counts, "id", "left")
    totals = (
        lookup_join(memberships, page_stats, "id")
        .groupBy(col("top_id").alias("id"))
        .agg(
            count("*").alias("pages"),
            F.sum("chunks").alias("chunks"),
            F.min("updated").alias("first_updated"),
            F.max("updated").alias("last_updated"),
            bool_or(col("id") == col("top_id")).alias("is_stored"),
        )
    )
    child_counts = (
        pages.filter(col("parent_id") != col("id"))
        .groupBy(col("parent_id").alias("id"))
        .agg(count("*").alias("children"))
    )
    return (
        totals.filter("is_stored")
        .join(child_counts, "id", "left")
        .select("id", "pages", "children", "chunks", "first_updated", "last_updated")
        .fillna(0)
    )


def resolve_roots(pages: DataFrame) -> DataFrame:
    """Follow ``parent_id`` from each page to its topmost ancestor, with no depth limit.

    ``state`` is ``rooted`` if that ancestor has no parent, ``dangling`` if its parent is not stored
    and ``cycle`` if the walk never ends. Uses pointer jumping: each iteration extends every pending
    walk by the walk of the page it has reached, doubling its length. If an iteration resolves no
    walks, only cycles remain.
    """
    walks, _ = _stage_walks(_init_walks(pages))
    resolved = walks.filter(isnotnull("state"))
    while True:
        pending = walks.filter(isnull("state"))
        walks, counts = _stage_walks(
            _extend_walks(pending, resolved.unionByName(pending))
        )
        resolved = resolved.unionByName(walks.filter(isnotnull("state")))
        if counts["ended"] in (0, counts["walks"]):
            break
    cycles = walks.filter(isnull("state")).select("id", lit("cycle").alias("state"))
    return resolved.unionByName(cycles, allowMissingColumns=True)


def _explode_ancestor_distances(pages: DataFrame) -> DataFrame:
    """Return one row per page and ancestor with a non-null id; the last listed has distance 1."""
    ancestors = pages.select(
        "id", posexplode(reverse("ancestors")).alias("place", "ancestor")
    )
    return ancestors.filter(isnotnull("ancestor.id")).select(
        "id",
        (col("place") + 1).alias("distance"),
        col("ancestor.id").alias("ancestor_id"),
        col("ancestor.title").alias("listed_title"),
    )


def _init_walks(pages: DataFrame) -> DataFrame:
    parents = pages.select(
        col("id").alias("parent_id"), col("id").alias("stored_parent")
    )
    state = when(isnull("parent_id"), "rooted").when(
        isnull("stored_parent"), "dangling"
    )
    return lookup_join(
        pages.select("id", "parent_id"), parents, "parent_id", "left"
    ).select(
        "id",
        state.alias("state"),
        coalesce("stored_parent", "id").alias("top_id"),
        isnotnull("stored_parent").cast("long").alias("depth"),
    )


def _extend_walks(pending_walks: DataFrame, all_walks: DataFrame) -> DataFrame:
    prefixes = pending_walks.select(
        "id", col("top_id").alias("via"), col("depth").alias("walked")
    )
    return lookup_join(
        prefixes, all_walks.withColumnRenamed("id", "via"), "via"
    ).select("id", "state", "top_id", (col("walked") + col("depth")).alias("depth"))


def _stage_walks(walks: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    observation = Observation()
    metrics = (count("*").alias("walks"), count("state").alias("ended"))
    # Few walks remain after the first iterations, so rebalance to avoid many small files.
    return (
        stage(walks.hint("rebalance").observe(observation, *metrics)),
        observation.get,
    )
