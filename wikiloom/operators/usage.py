"""Search usage reports built from the logs of asks (search requests) and the hits served for them.

Both logs may contain duplicate rows, which every report counts only once.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from wikiloom.functions.instants import (
    MICROS_PER_SECOND,
    micros_between,
    utc_day,
    utc_week,
)
from wikiloom.functions.text import null_to_empty, normalize_question
from wikiloom.operators.contexts import with_chunks, with_context, with_pages
from wikiloom.operators.pages import parse_landed_records
from wikiloom.operators.relational import (
    as_of_join,
    lookup_join,
    top_n_per_key,
    with_columns_evaluated_once,
)
from wikiloom.sources.scratch import stage

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def hit_log_to_results(hits: DataFrame) -> DataFrame:
    """Convert the hit log to the search result schema, treating each ask as a question."""
    return hits.selectExpr(
        "ask_id AS question_id", "hit_rank AS rank", "chunk_id"
    ).distinct()


def build_logged_contexts(
    asks: DataFrame, hits: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Return each ask's ``question`` with the ``hits`` and ``context`` used to answer it."""
    questions = asks.select(col("ask_id").alias("question_id"), "question").distinct()
    contexts = with_context(questions, hit_log_to_results(hits), chunks)
    return contexts.withColumnRenamed("question_id", "ask_id")


def compute_daily_quality(
    asks: DataFrame, hits: DataFrame, depth: int = 5
) -> DataFrame:
    """Compute daily success rate, MRR and nDCG over the top ``depth`` hits of rated asks."""
    ranks = range(1, depth + 1)
    discounts = [1 / math.log2(rank + 1) for rank in ranks]
    helpful_rank = when(col("helpful"), col("hit_rank"))
    relevances = [F.max(when(helpful_rank == rank, 1).otherwise(0)) for rank in ranks]
    ideal_dcg = get(lit(list(itertools.accumulate(discounts))), sum(relevances) - 1)
    dcg = sum(
        rel * discount for rel, discount in zip(relevances, discounts, strict=True)
    )
    ask_metrics = (
        hits.filter(col("hit_rank").between(1, depth))
        .groupBy("ask_id")
        .agg(
            bool_or(isnotnull("helpful")).alias("rated"),
            bool_or("helpful").cast("double").alias("success"),
            zeroifnull(1 / F.min(helpful_rank)).alias("mrr"),
            zeroifnull(dcg / ideal_dcg).alias("ndcg"),
        )
    )
    metric_cols = ("success", "mrr", "ndcg")
    return (
        asks.select("ask_id", utc_day("asked_at").alias("day"))
        .dropDuplicates(["ask_id"])
        .join(ask_metrics, "ask_id", "left")
        .groupBy("day")
        .agg(
            count("*").alias("asks"),
            count_if(isnull("rated")).alias("empty_asks"),
            count_if("rated").alias("rated_asks"),
            *(avg(when(col("rated"), col(name))).alias(name) for name in metric_cols),
        )
    )


def content_gaps(asks: DataFrame, hits: DataFrame) -> DataFrame:
    """Find questions that, at least once, returned no hits or received only unhelpful ratings."""
    # An ask whose hits are all unrated does not count as failed.
    outcomes = hits.groupBy("ask_id").agg(
        bool_or("helpful").eqNullSafe(False).alias("failed")
    )
    failed = coalesce("failed", lit(True))
    return (
        _with_normalized_question(asks, "user_id", "asked_at")
        .join(outcomes, "ask_id", "left")
        .groupBy("question_form")
        .agg(
            count("*").alias("asks"),
            count_if(failed).alias("failed_asks"),
            count_distinct(when(failed, col("user_id"))).alias("failed_users"),
            F.max(when(failed, col("asked_at"))).alias("last_failed"),
        )
        .filter(col("failed_asks") > 0)
    )


def find_frequent_questions(asks: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find questions that account for at least ``min_share`` of all asks, with their ask counts.

    The counts are exact. The log must be deduplicated first, which costs more than counting, so an
    approximate sketch would save nothing.
    """
    counts = (
        _with_normalized_question(asks)
        .groupBy("question_form")
        .agg(count("*").alias("asks"))
    )
    return counts.filter(col("asks") >= min_share * counts.agg(F.sum("asks")).scalar())


def outdated_hits(
    asks: DataFrame, hits: DataFrame, chunks: DataFrame, landed_records: DataFrame
) -> DataFrame:
    """Find hits whose page was edited after the chunk was built and before the user asked."""
    served_hits = with_chunks(
        hits.select("ask_id", "hit_rank", "chunk_id").distinct(),
        chunks,
        "document_id",
        "built_at",
    )
    ask_times = asks.select("ask_id", col("asked_at").alias("time")).distinct()
    timestamped_hits = stage(lookup_join(served_hits, ask_times, "ask_id"))
    edits = with_columns_evaluated_once(
        parse_landed_records(landed_records), document_id=col("id"), time=col("updated")
    )
    lag_micros = micros_between("event.time", "time")
    return (
        as_of_join(timestamped_hits, edits, "document_id", "time", "version")
        .filter(col("event.time") > col("built_at"))
        .select(
            *("ask_id", "hit_rank", "chunk_id", "document_id", "event.version"),
            col("event.time").alias("edited_at"),
            call_function("div", lag_micros, lit(MICROS_PER_SECOND)).alias(
                "lag_seconds"
            ),
        )
    )


def most_served_pages(
    hits: DataFrame, chunks: DataFrame, pages: DataFrame, per_space: int = 10
) -> DataFrame:
    """Return each space's top pages by number of asks served, with their user ratings."""
    served_hits = hits.select("ask_id", "hit_rank", "chunk_id", "helpful").distinct()
    page_stats = (
        with_chunks(served_hits, chunks, "document_id")
        .groupBy("document_id")
        .agg(
            count_distinct("ask_id").alias("asks"),
            count("*").alias("hits"),
            count_if(col("hit_rank") == 1).alias("first_hits"),
            avg(col("helpful").cast("double")).alias("helpful_share"),
        )
    )
    enriched = with_pages(page_stats, pages, "space_key", "title")
    return top_n_per_key(
        enriched, ["space_key"], [desc("asks"), asc("document_id")], per_space
    ).select(
        *("space_key", "rank", col("document_id").alias("page_id"), "title"),
        *("asks", "hits", "first_hits", "helpful_share"),
    )


def estimate_search_reach(
    asks: DataFrame, hits: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Estimate distinct users and pages served at the ``space_week``, ``space`` and ``all`` grains.

    HyperLogLog sketches are built once per space and week, then merged for the coarser grains.
    """
    ask_dimensions = asks.select(
        "ask_id",
        "user_id",
        null_to_empty("space_key").alias("space_key"),
        utc_week("asked_at").alias("week"),
    )
    served_hits = with_chunks(hits.select("ask_id", "chunk_id"), chunks, "document_id")
    id_cols = {"users": "user_id", "pages": "document_id"}
    grain = when(isnull("space_key"), "all").when(isnull("week"), "space")
    return (
        lookup_join(served_hits, ask_dimensions.distinct(), "ask_id")
        .groupBy("space_key", "week")
        .agg(
            *(
                hll_sketch_agg(id_col, _HLL_LG_CONFIG_K).alias(name)
                for name, id_col in id_cols.items()
            )
        )
        .rollup("space_key", "week")
        .agg(
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_cols)
        )
        .select(
            grain.otherwise("space_week").alias("grain"), "space_key", "week", *id_cols
        )
    )


def _with_normalized_question(asks: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated asks that have a non-empty normalized question, in ``question_form``."""
    normalized = with_columns_evaluated_once(
        asks, question_form=normalize_question(col("question"))
    )
    with_question = normalized.filter(col("question_form") != "")
    return with_question.select("ask_id", "question_form", *columns).dropDuplicates(
        ["ask_id"]
    )
