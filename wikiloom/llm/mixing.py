"""Mix sources to target weights using systematic sampling (Madow, 1949)."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    floor,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from wikiloom.llm.rows import row_key, replicate_rows, with_rank
from wikiloom.operators.relational import lookup_join
from wikiloom.sources.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_OFFSET_STEPS = 2**32

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing sources.

    The output size is ``budget`` times the total word count, split across sources by weight. Each
    source's target is capped at ``max_epochs`` times its own word count.
    """

    weighting: Weighting
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_map = map_from_arrays(
            lit(list(weights)), lit(list(map(float, weights.values())))
        )
        weight = coalesce(try_element_at(weight_map, "source"), lit(float(default)))
        return sources_df.withColumn("weight", weight)

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_rank(
            sources_df, lit(True), [asc_nulls_last("source")], "place"
        )
        weight_index = (col("place") % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", lit(list(map(float, weights)))[weight_index]
        ).drop("place")

    return add_weights


def plan_mixture(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each row's ``size``, ``source_size``, ``target``, words ``taken`` and ``copies``.

    Sizes are word counts (0 for null text), and null is treated as a source of its own. Each
    document's expected copy count is ``target / source_size``. These are summed cumulatively in
    size order, starting from a random offset per source, and a document is sampled once for each
    integer boundary it crosses. Its copy count is therefore the expected count rounded up or down,
    and a source misses its target by less than its largest document. Ties in size are broken by a
    hash of the ID, so results are deterministic.

    Duplicate rows and null IDs are preserved, other columns are ignored, and empty input produces
    empty output.
    """
    sizes_df = docs.select(
        "doc_id", "source", _word_count(), col("doc_id").alias("key")
    )
    return _sample_copy_counts(sizes_df, mixture).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "copies",
    )


def mix_sources(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Replicate each row by its ``plan_mixture`` copy count, preserving its ID and all columns."""
    sampled_df = _sample_copy_counts(
        docs.select("doc_id", "source", _word_count(), row_key(docs).alias("key")),
        mixture,
    )
    return replicate_rows(docs, sampled_df.select("key", "copies"))


def _word_count() -> Column:
    return (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )


def _sample_copy_counts(sizes_df: DataFrame, mixture: MixtureConfig) -> DataFrame:
    sizes_df = stage(sizes_df)
    totals_df = stage(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources_df = _with_target_sizes(stage(mixture.weighting(totals_df)), mixture)
    seed = lit(mixture.seed)
    order_by = [desc("size"), xxhash64("doc_id", seed), "key"]
    # Wrap the source in a struct to make the join null-safe.
    join_key = struct("source")
    ranked_df = lookup_join(
        with_rank(sizes_df, col("source"), order_by, "earlier").withColumn(
            "origin", join_key
        ),
        sources_df.select(
            join_key.alias("origin"), "source_size", "target", "expected"
        ),
        "origin",
    )
    # The integer part of the expected count crosses the same number of boundaries at any offset.
    integer_part = floor("expected")
    fractional_part = col("expected") - integer_part
    offset = pmod(xxhash64("source", seed), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    start, end = (offset + fractional_part * (col("earlier") + step) for step in (0, 1))
    return ranked_df.withColumn("copies", integer_part + floor(end) - floor(start))


def _with_target_sizes(sources_df: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add each source's ``target`` size and ``expected`` copy count using water-filling.

    The words per unit of weight are increased until the capped sources' excess is redistributed.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size.cast("double") * mixture.max_epochs
    rate = 0.0
    while True:
        is_capped = weight * rate >= cap
        remaining_budget = mixture.budget * F.sum(size) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_rate,) = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= rate:
            break
        rate = next_rate
    target = least(weight * rate, cap)
    return sources_df.withColumns(
        {"target": target, "expected": coalesce(try_divide(target, size), lit(0.0))}
    )
