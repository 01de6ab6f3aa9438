"""Materialize intermediate results in shared storage so they survive executor loss."""

import contextvars
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from wikiloom.sources.paths import ManagedFolder, HadoopPath

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_application_folders_lock = threading.Lock()
_current_scratch_scope: contextvars.ContextVar[ManagedFolder | None] = (
    contextvars.ContextVar("scratch", default=None)
)


def get_application_folder(spark: SparkSession) -> ManagedFolder:
    """This application's own folder under ``spark.checkpoint.dir``, removed when it ends."""
    key = (spark.sparkContext.applicationId, _shared_folder(spark))
    with _application_folders_lock:
        if key not in _application_folders:
            folder = HadoopPath(spark, key[1]).new_folder("wikiloom")
            folder.remove_at_exit()
            _application_folders[key] = folder
        return _application_folders[key]


def new_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Return a unique folder, deleted when the enclosing ``scratch_scope`` or application ends."""
    return (_current_scratch_scope.get() or get_application_folder(spark)).new_folder(
        purpose
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in the block on exit, so long-running jobs do not fill the disk."""
    folder = new_scratch_folder(spark, "scope")
    token = _current_scratch_scope.set(folder)
    try:
        yield
    finally:
        _current_scratch_scope.reset(token)
        folder.remove()


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This computes it once for multiple consumers, truncates its lineage, and gives the optimizer
    accurate size statistics for choosing broadcast joins. Filters on the ``partition_by`` column
    benefit from partition pruning.
    """
    spark = df.sparkSession
    path = str(new_scratch_folder(spark, "stage"))
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``df`` and return it with its row count, without running a second job."""
    observation = Observation()
    staged_df = stage(df.observe(observation, count("*").alias("rows")))
    return staged_df, observation.get["rows"]


def stage_unless_broadcastable(df: DataFrame) -> DataFrame:
    """Stage ``df`` unless its estimated size is already within the broadcast join threshold."""
    # The optimizer's size estimate is only available in sessions with direct JVM access.
    if not hasattr(df, "_jdf"):
        return stage(df)
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df if int(str(estimated_bytes)) <= threshold else stage(df)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
