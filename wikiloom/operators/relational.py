"""Ranking, upsert and join operators that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnotnull,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from wikiloom.functions.instants import time_bucket
from wikiloom.sources.scratch import stage


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order_by``, with a one-based ``rank`` column.

    For ``n`` up to 1000, Spark limits each key to ``n`` rows per task before the shuffle (a
    partial ``WindowGroupLimit``), so no single task receives all the rows of a hot key.
    """
    ranked = _limit_per_key(df, keys, order_by, n)
    return ranked.withColumn("rank", expr("bigint(_place)")).drop("_place")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return _limit_per_key(df, keys, order_by, 1).drop("_place")


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``incoming``, which must be unique by ``keys``, into ``existing``.

    Columns missing from either side are filled with nulls.
    """
    unmatched = existing.join(incoming.select(*keys), list(keys), "left_anti")
    return incoming.unionByName(unmatched, allowMissingColumns=True)


def exclude_ids(df: DataFrame, ids: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of ``columns`` matches a value in the single-column table ``ids``."""
    filtered = df
    for column in columns:
        filtered = lookup_join(filtered, ids.toDF(column), column, "left_anti")
    return filtered.select(*df.columns)


def digest(columns: Sequence[str]) -> Column:
    """Hash the columns into a SHA-256 ``digest``, to compare wide rows without shuffling them."""
    serialized = to_json(
        struct(*columns), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
    )
    return unhex(sha2(serialized, 256)).alias("digest")


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    skewed partitions of ``df`` across tasks. Splitting requires both sides to come directly from a
    shuffle, which is not the case for a table just aggregated by the join key. An optimizer
    barrier hides that aggregation, so the skew join optimization is always available.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(_add_optimizer_barrier(lookup, *join_keys), join_keys, how)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Predicate pushdown otherwise inlines a column's expression into every filter on it, which
    repeats expensive work such as parsing.
    """
    return _add_optimizer_barrier(df.withColumns(columns), *columns)


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_column: str,
    value_column: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add the latest ``event`` for each row's key at or before its time, or null if there is none.

    Both sides must have ``key`` and ``time_column``. An event is a struct of its time and its
    non-null ``value_column``; ties on time are broken by the greatest value.

    This avoids a range join. Each key's timeline is split into time buckets that are scanned in
    parallel, and only one event per bucket is forward-filled into later buckets.
    """
    timeline = stage(
        events.select(key, time_column, value_column)
        .unionByName(df.select(key, time_column), allowMissingColumns=True)
        .dropna(subset=[key, time_column])
        .groupBy(key, time_column)
        .agg(F.max(value_column).alias(value_column))
    ).withColumn("slot", time_bucket(time_column, bucket_seconds))
    last_event = F.max(when(isnotnull(value_column), struct(time_column, value_column)))
    start = Window.unboundedPreceding
    prior_buckets_window = (
        Window.partitionBy(key).orderBy("slot").rowsBetween(start, -1)
    )
    bucket_window = (
        Window.partitionBy(key, "slot").orderBy(time_column).rowsBetween(start, 0)
    )
    prior_events = (
        timeline.groupBy(key, "slot")
        .agg(last_event.alias("last"))
        .select(key, "slot", F.max("last").over(prior_buckets_window).alias("carried"))
    )
    latest_events = timeline.join(prior_events, [key, "slot"]).select(
        key,
        time_column,
        coalesce(last_event.over(bucket_window), "carried").alias("event"),
    )
    return lookup_join(df, latest_events, [key, time_column], "left")


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores, ahead of compute-heavy work on small rows.

    AQE would otherwise coalesce the partitions based on their size in bytes.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def sample_deterministically(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Return a reproducible sample of about ``sample_size`` rows, capped at twice that size."""
    if total_rows > sample_size:
        df = df.filter(xxhash64(key) < sample_size * 2**64 // total_rows - 2**63)
    return df.orderBy(key).limit(2 * sample_size)


def _limit_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {n}")


def _add_optimizer_barrier(df: DataFrame, *names: str) -> DataFrame:
    """Pass columns through a single-row generator, which is opaque to the optimizer."""
    quoted_columns = ", ".join(f"`{name}`" for name in names)
    return df.selectExpr(
        f"* EXCEPT ({quoted_columns})", f"inline(array(struct({quoted_columns})))"
    )
