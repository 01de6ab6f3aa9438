"""Replay static tables through a streaming job to backfill its output tables."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from wikiloom.sources.scratch import new_scratch_folder, scratch_scope
from wikiloom.sources.store import Store
from wikiloom.streaming.jobs import StreamJob

_INPUT_BYTES_PER_PARTITION = 64 * 1024 * 1024
_MIN_BYTES_PER_CORE = 1024 * 1024


class FileFeed:
    """Splits a table into groups of files (deliveries) to move into a stream's source directory.

    Rows are hash-partitioned on the first column, so every delivery contains late-arriving rows.
    """

    def __init__(self, df: DataFrame, deliveries: int, seed: int = 0):
        spark = df.sparkSession
        scratch_dir = new_scratch_folder(spark, "feed")
        self._waiting = scratch_dir / "waiting"
        self._inbox = scratch_dir / "inbox"
        delivery_id = pmod(xxhash64(df.columns[0], lit(seed)), lit(deliveries))
        df.withColumn("delivery", delivery_id).write.parquet(
            str(self._waiting), None, "delivery"
        )
        self._inbox.make_folder()
        self._deliveries = [
            name for name in self._waiting.names() if name.startswith("delivery=")
        ]
        if not self._deliveries:
            # Write one empty batch so that the job still creates its tables.
            df.limit(0).write.parquet(str(self._inbox / "nothing"))
        self.size = self._waiting.size()
        files_per_trigger = min(
            ((self._waiting / name).file_count() for name in self._deliveries),
            default=1,
        )
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_trigger, recursiveFileLookup=True
        )
        self.stream = reader.schema(df.schema).parquet(str(self._inbox))

    def deliver(self, count: int) -> None:
        """Move the next ``count`` deliveries into the source directory."""
        for name in self._deliveries[:count]:
            (self._waiting / name).move_to(self._inbox / name)
        del self._deliveries[:count]


def replay(
    store: Store,
    build_job: Callable[..., StreamJob],
    *tables: DataFrame,
    batches: int = 3,
    stop_once: bool = True,
) -> None:
    """Call ``build_job`` with one stream per table and run the job until all rows are processed.

    With ``stop_once``, the query stops after the first batch and resumes from its checkpoint.
    """
    with scratch_scope(store.spark):
        feeds = [FileFeed(table, batches, seed) for seed, table in enumerate(tables)]
        job = build_job(*(feed.stream for feed in feeds))
        if job.checkpoint(store).exists():
            raise ValueError(
                f"{job.name} has run on this store before; rows would count twice"
            )
        num_partitions = _estimate_state_partitions(
            store, sum(feed.size for feed in feeds)
        )
        for num_deliveries in (1, batches - 1) if stop_once else (batches,):
            for feed in feeds:
                feed.deliver(num_deliveries)
            job.start(store, state_partitions=num_partitions).awaitTermination()


def _estimate_state_partitions(store: Store, input_bytes: int) -> int:
    """Scale the state partition count with input size, since each partition writes files every batch."""
    total_cores = store.spark.sparkContext.defaultParallelism
    cores_to_use = min(total_cores, math.ceil(input_bytes / _MIN_BYTES_PER_CORE))
    return max(cores_to_use, math.ceil(input_bytes / _INPUT_BYTES_PER_PARTITION), 2)
