"""Write a stream's micro-batches to a store with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wikiloom.sources.paths import HadoopPath
from wikiloom.sources.scratch import scratch_scope
from wikiloom.sources.store import Store, StoreTransaction

# No job here drops late rows, so state is never evicted and must be stored on disk, not on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (``rows``) and a callback (``apply``) that writes each batch to a store.

    The batch id is committed together with the batch's changes, so a batch that Spark replays after
    a restart is not applied twice. The stream's checkpoint is located inside the store.

    ``apply`` only appends to log tables, so its cost scales with the batch size. ``settle`` merges
    the logs into their target tables or drops superseded log rows, which rewrites whole tables. If
    ``settle_every`` is set, it runs in every batch whose 1-based number is a multiple of that value.
    """

    name: str
    rows: DataFrame
    apply: Callable[[StoreTransaction, DataFrame], None]
    settle: Callable[[StoreTransaction], None] | None = None
    settle_every: int | None = None
    stateful: bool = False
    output_mode: str = "append"

    def __post_init__(self) -> None:
        if self.settle_every is not None and self.settle_every < 1:
            raise ValueError(f"cannot settle every {self.settle_every} batches")

    def start(
        self,
        store: Store,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval``, it processes the available input and stops.

        A ``stateful`` job's partition count is fixed permanently on its first start. It is
        ``state_partitions`` if given, otherwise the session's number of shuffle partitions.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        settings = dict(_STATE_STORE_CONF)
        if self.stateful and state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(partial(self.commit, store))
            .option("checkpointLocation", str(self.checkpoint(store)))
            .trigger(**trigger)
        )
        with _stream_start_lock, _override_session_conf(
            self.rows.sparkSession, settings
        ):
            return writer.start()

    def compact(self, store: Store) -> None:
        """Run ``settle`` over all committed batches. Call only while the job is stopped."""
        if self.settle:
            with scratch_scope(store.spark), store.update() as txn:
                self.settle(txn)

    def checkpoint(self, store: Store) -> HadoopPath:
        return store.root / "_checkpoints" / self.name

    def commit(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"stream.{self.name}"
        if batch_id <= store.progress(progress_key, -1):
            # Already committed, but Spark's state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.update() as txn:
            self.apply(txn, batch_df)
            if self.settle_every and (batch_id + 1) % self.settle_every == 0:
                self.settle(txn)
            txn.save_progress(progress_key, batch_id)


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key over the lifetime of the stream.

    Streaming deduplication has no partial aggregation before the shuffle, so all duplicates of a
    row would go to one task. Each Arrow batch is deduplicated first to reduce that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session config. A query copies it on start, so it can be restored right after."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
