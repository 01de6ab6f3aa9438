"""Rank and select corpus rows without shuffling a large group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat_ws,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from wikiloom.operators.relational import first_per_key, lookup_join
from wikiloom.sources.scratch import stage


def range_partition_and_sort(
    df: DataFrame, group_col: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each ``row`` with its ``group``, partition id (``range``) and row id (``number``).

    Row ids increase in sort order and are consecutive within a partition. The result is staged to
    keep them stable.
    """
    return stage(
        df.repartitionByRange(group_col, *order_by)
        .sortWithinPartitions(group_col, *order_by)
        .select(
            struct("*").alias("row"),
            struct(group_col.alias("value")).alias("group"),
            spark_partition_id().alias("range"),
            monotonically_increasing_id().alias("number"),
        )
    )


def with_rank(
    df: DataFrame, group_col: Column, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add each row's zero-based rank within its group by ``order_by``. Nulls form their own group.

    Rows are range-partitioned, so a large group spans many tasks. Each task numbers its own rows,
    and the running total uses only one count per group and partition. Sampling the range boundaries
    scans ``df`` an extra time, so it should be cheap to read.
    """
    numbered_df = range_partition_and_sort(df, group_col, order_by)
    running_total = F.sum("rows").over(Window.partitionBy("group").orderBy("range"))
    offsets_df = stage(
        numbered_df.groupBy("group", "range")
        .agg(count("*").alias("rows"), F.min("number").alias("first"))
        .select(
            "group",
            "range",
            (running_total - col("rows") - col("first")).alias("shift"),
        )
    )
    rank = col("number") + col("shift")
    return lookup_join(numbered_df, offsets_df, ["group", "range"]).select(
        "row.*", rank.alias(output_col)
    )


def row_key(docs: DataFrame) -> Column:
    """Build a compact key that identifies each distinct row, even with duplicate or null ids."""
    string_cols = [
        docs[f"`{name.replace('`', '``')}`"].cast("string") for name in docs.columns
    ]
    row_hash = xxhash64(*string_cols, *(column.isNull() for column in string_cols))
    # Use a string key: a struct would be cast to match its staged copy, causing a second shuffle.
    return concat_ws(":", "doc_id", F.hex(row_hash))


def replicate_rows(docs: DataFrame, selection_df: DataFrame) -> DataFrame:
    """Replicate documents per ``selection_df``, which holds each row's ``row_key`` and ``copies``.

    Selection runs on narrow rows, and the text is attached in a single join. Only exact duplicate
    rows, if there are any, need to be deduplicated first.
    """
    aggregations = F.sum("copies").cast("int").alias("copies"), (count("*") > 1).alias(
        "repeated"
    )
    copies_df = stage(
        selection_df.groupBy("key").agg(*aggregations).filter("copies > 0")
    )
    keyed_df = docs.select(row_key(docs).alias("key"), struct("*").alias("row"))
    selected_df = keyed_df.join(copies_df.filter("NOT repeated"), "key")
    duplicate_keys_df = copies_df.filter("repeated")
    if not duplicate_keys_df.isEmpty():
        selected_df = selected_df.union(
            first_per_key(
                keyed_df.join(duplicate_keys_df, "key"), ["key"], [col("key")]
            )
        )
    return selected_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )
