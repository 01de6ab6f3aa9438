"""Per-space load metrics for a crawl, computed from key columns only."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit

from wikiloom.operators.pages import EDGE_KEY, edges
from wikiloom.operators.records import filter_accepted
from wikiloom.operators.relational import lookup_join

_REJECTION_REASONS = ("not_object", "no_page", "null_id", "no_title")
_PAGE_OUTCOMES = ("pages_inserted", "pages_replaced")
_EDGE_OUTCOMES = ("edges_inserted", "edges_replaced")
COUNT_COLUMNS = (
    "items",
    *_REJECTION_REASONS,
    "superseded",
    *_PAGE_OUTCOMES,
    *_EDGE_OUTCOMES,
)


def build_load_report(
    audit: DataFrame,
    items: DataFrame,
    deduplicated: DataFrame,
    pages: DataFrame,
    hierarchy: DataFrame,
) -> DataFrame:
    """Return the ``outcome`` and ``COUNT_COLUMNS`` per audited space, given the pre-load tables.

    Each item is rejected for one reason, superseded during deduplication by id, or upserted as a
    new or replacement page. Each edge counts once, in the space of its page's deduplicated record.
    """
    page_spaces = deduplicated.select("id", "space_key")
    edge_keys = edges(filter_accepted(items)).select(*EDGE_KEY).distinct()
    edge_spaces = lookup_join(
        edge_keys, page_spaces.withColumnRenamed("id", "page_id"), "page_id"
    )
    outcomes = (
        items.select("space_key", coalesce("reason", lit("accepted")).alias("fate"))
        .union(_classify_upserts(page_spaces, pages.select("id"), *_PAGE_OUTCOMES))
        .union(
            _classify_upserts(edge_spaces, hierarchy.select(*EDGE_KEY), *_EDGE_OUTCOMES)
        )
    )

    def count_outcomes(*names: str):
        return count_if(col("fate").isin(*names))

    metrics = {name: count_outcomes(name) for name in COUNT_COLUMNS} | {
        "items": count_outcomes("accepted", *_REJECTION_REASONS),
        "superseded": count_outcomes("accepted") - count_outcomes(*_PAGE_OUTCOMES),
    }
    counts = outcomes.groupBy("space_key").agg(
        *(metrics[name].alias(name) for name in COUNT_COLUMNS)
    )
    return (
        audit.select("space_key", "outcome").join(counts, "space_key", "left").fillna(0)
    )


def _classify_upserts(
    incoming: DataFrame, stored_keys: DataFrame, insert_label: str, replace_label: str
) -> DataFrame:
    joined = incoming.join(
        stored_keys.withColumn("fate", lit(replace_label)), stored_keys.columns, "left"
    )
    return joined.select("space_key", coalesce("fate", lit(insert_label)))
