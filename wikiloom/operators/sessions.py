"""Sessionize each user's asks, starting a new session when inactivity exceeds a given gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, struct

from wikiloom.functions.instants import MICROS_PER_SECOND, micros_between, time_bucket

DEFAULT_GAP_SECONDS = 30 * 60


def build_single_ask_sessions(asks: DataFrame) -> DataFrame:
    """Create one session per ask that has a ``user_id``. Expects deduplicated ``asks``."""
    return asks.filter(isnotnull("user_id")).select(
        "user_id",
        col("asked_at").alias("started_at"),
        col("asked_at").alias("ended_at"),
        lit(1).cast("long").alias("asks"),
        col("question").alias("last_question"),
        col("ask_id").alias("last_ask_id"),
    )


def merge_sessions(
    sessions: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``gap_seconds`` apart.

    Sessions that start in the same ``gap_seconds`` time bucket always merge, so they are
    pre-aggregated. The window functions then process at most one row per user and bucket, even
    for high-volume users such as bots.
    """
    bucketed = _aggregate_sessions(
        sessions.withColumn("part", time_bucket("started_at", gap_seconds))
    )
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        micros_between(previous_end, "started_at") > gap_seconds * MICROS_PER_SECOND
    )
    session_index = count_if("after_pause").over(
        user_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return _aggregate_sessions(
        bucketed.withColumn("after_pause", is_new_session).withColumn(
            "part", session_index
        )
    )


def _aggregate_sessions(sessions: DataFrame) -> DataFrame:
    last_ask = F.max(struct("ended_at", "last_ask_id", "last_question"))
    return (
        sessions.groupBy("user_id", "part")
        .agg(
            F.min("started_at").alias("started_at"),
            last_ask["ended_at"].alias("ended_at"),
            F.sum("asks").alias("asks"),
            last_ask["last_question"].alias("last_question"),
            last_ask["last_ask_id"].alias("last_ask_id"),
        )
        .drop("part")
    )
