"""Extract the page link graph, which text conversion discards, and compute PageRank on it."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
)

from wikiloom.functions.markup import extract_linked_page_ids
from wikiloom.operators.pages import deduplicate_pages, parse_landed_records
from wikiloom.operators.relational import lookup_join
from wikiloom.sources.scratch import stage, stage_and_count

# Propagation steps per query plan before the results are staged to truncate the lineage.
_STEPS_PER_STAGE = 4


def extract_link_lists(landed: DataFrame) -> DataFrame:
    """Return each page's ``id`` and the ``targets`` in its latest body. Bodies are not shuffled."""
    records = parse_landed_records(landed).withColumn(
        "targets", extract_linked_page_ids(col("content_html"))
    )
    return deduplicate_pages(records).select("id", "targets")


def count_links(link_lists: DataFrame, known_pages: DataFrame) -> DataFrame:
    """Count links per source and target, flagging targets not in ``known_pages`` as ``dead``."""
    links = (
        link_lists.select(
            col("id").alias("source_id"), explode("targets").alias("target_id")
        )
        .groupBy("source_id", "target_id")
        .agg(count("*").alias("links"))
    )
    valid_targets = known_pages.select(
        col("id").alias("target_id"), lit(False).alias("dead")
    )
    flagged = lookup_join(links, valid_targets.distinct(), "target_id", "left").fillna(
        {"dead": True}
    )
    return flagged.select("source_id", "target_id", "links", "dead")


def page_rank(
    link_lists: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each page's link counts and PageRank ``authority`` after exactly ``iterations`` steps.

    Duplicate links count once. Self-links and links to unknown pages are ignored. The rank of a
    dangling page (one with no outgoing links) is distributed across all pages.

    Each iteration propagates rank along the links, then adds a uniform teleport term to restore a
    total of 1. That term needs a global sum, which would block every step. Because the update is
    linear, it is enough to propagate a unit weight from every page for 1, 2, ... steps and take a
    linear combination of the results once at the end.
    """
    pages, page_count = stage_and_count(link_lists)
    links = stage(_build_weighted_links(pages, damping))
    step_weights = _propagate_weights(pages, links, iterations)
    totals = dict(step_weights.groupBy("steps").sum("weight").collect())

    teleport_terms: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            term * totals.get(step, 0)
            for step, term in enumerate(teleport_terms, start=1)
        )
        teleport_terms.insert(0, (1 - propagated) / max(page_count, 1))

    contributions = step_weights.select(
        "id", (col("weight") * get(lit(teleport_terms), "steps")).alias("share")
    )
    endpoints = links.unpivot([], ["source_id", "target_id"], "end", "id")
    return (
        contributions.unionByName(endpoints, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.sum("share").alias("authority"),
            count_if(col("end") == "target_id").alias("in_links"),
            count_if(col("end") == "source_id").alias("out_links"),
        )
    )


def _build_weighted_links(pages: DataFrame, damping: float) -> DataFrame:
    targets = explode(array_except("targets", array("id")))
    all_links = pages.select(col("id").alias("source_id"), targets.alias("target_id"))
    links = lookup_join(
        all_links, pages.select(col("id").alias("target_id")), "target_id", "left_semi"
    )
    link_weights = links.groupBy("source_id").agg(
        (damping / count("*")).alias("fraction")
    )
    return lookup_join(links, link_weights, "source_id")


def _propagate_weights(
    pages: DataFrame, links: DataFrame, iterations: int
) -> DataFrame:
    """Return the ``weight`` propagated to each page after 0 to ``iterations`` ``steps``."""
    # Each step feeds both the output and the next step. Spark reuses its result only if both plans
    # match, so apply the null filter implied by the next step's join up front.
    links = links.filter("target_id IS NOT NULL")
    weights = pages.selectExpr("id", "1D AS weight")
    staged = [weights.withColumn("steps", lit(0))]
    pending = []
    incoming_weight = F.sum(col("weight") * col("fraction")).alias("weight")
    for step in range(1, iterations + 1):
        contributions = links.join(
            weights.withColumnRenamed("id", "source_id"), "source_id"
        )
        weights = contributions.groupBy(col("target_id").alias("id")).agg(
            incoming_weight
        )
        pending.append(weights.withColumn("steps", lit(step)))
        if len(pending) == _STEPS_PER_STAGE or step == iterations:
            staged.append(stage(reduce(DataFrame.unionByName, pending)))
            weights = staged[-1].filter(col("steps") == step).drop("steps")
            pending = []
    return reduce(DataFrame.unionByName, staged)
