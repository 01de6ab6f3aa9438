"""Queries over the wiki's page tree and link graph."""

from pyspark.sql import DataFrame, SparkSession

from wikiloom.operators import links, tree
from wikiloom.sources.inputs import read_table, read_tables


def page_breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's breadcrumb path from the root using current titles, for citations.

    If an ancestor is not stored or has no current title, the title in the page's ancestor list is
    used instead. ``missing_ancestors`` counts the ancestors that are not stored.
    """
    return tree.build_breadcrumbs(read_table(spark, data_dir, "stored_pages"))


def subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page and chunk counts and the earliest and latest edit for each page's subtree.

    A subtree is the page itself and the stored pages with an edge to it, including stale edges.
    ``children`` is computed from ``parent_id`` instead.
    """
    inputs = read_tables(
        spark, data_dir, "stored_pages", "stored_hierarchy", "wiki_chunks"
    )
    return tree.aggregate_subtrees(*inputs)


def inherited_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate labels down the page tree, so that pages inherit their ancestors' labels.

    Returns one row per page and label, with the nearest page that has the label and the distance to
    it (0 for the page's own labels).
    """
    return tree.inherited_labels(read_table(spark, data_dir, "stored_pages"))


def resolve_page_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each page's root by following its parents, detecting dangling references and cycles.

    Each page is classified as ``rooted``, ``dangling`` (a parent in its chain is not stored) or
    ``cycle``. Pages classified as ``cycle`` have no root or depth.
    """
    return tree.resolve_roots(read_table(spark, data_dir, "stored_pages"))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links between pages and flag those whose target is neither landed nor stored.

    Links are extracted from the markup of each page's latest record. Returns one row per source and
    target pair.
    """
    landed, stored = read_tables(spark, data_dir, "landed_pages", "stored_pages")
    known_page_ids = landed.select("id").union(stored.select("id"))
    return links.count_links(links.extract_link_lists(landed), known_page_ids)


def page_link_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Compute each page's PageRank authority score, as a prior for ranking search results.

    Returns one row per landed page. The scores sum to 1.
    """
    link_lists = links.extract_link_lists(read_table(spark, data_dir, "landed_pages"))
    return links.page_rank(link_lists, iterations)
