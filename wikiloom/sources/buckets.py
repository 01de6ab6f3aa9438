"""Read and write bucketed Parquet folders, with one file per bucket, sorted by the bucket key.

Joining on the bucket key avoids shuffling or sorting the table. Spark only gets bucketing metadata
from its catalog, so a folder is registered under a temporary name while it is written or opened.
The entry is an external table, so dropping it does not delete any files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wikiloom.sources.catalog import to_sql_literal, quoted

# Session config key for the average bucket size above which the bucket count is doubled.
BUCKET_BYTES_SETTING = "spark.wikiloom.bucketBytes"
_DEFAULT_BUCKET_BYTES = 1024**3


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing into ``count`` buckets by ``keys``, which should not be heavily skewed."""

    keys: tuple[str, ...]
    count: int

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", tuple(self.keys))

    @classmethod
    def for_session(cls, spark: SparkSession, keys: Sequence[str]) -> BucketSpec:
        """Create a spec with one bucket per core, or per shuffle partition if configured higher."""
        shuffle_partitions = int(
            spark.conf.get("spark.sql.shuffle.partitions", None) or 1
        )
        num_buckets = max(spark.sparkContext.defaultParallelism, shuffle_partitions)
        return cls(keys, min(num_buckets, _get_max_buckets(spark)))

    def grown_for(self, spark: SparkSession, table_bytes: int) -> BucketSpec:
        """Return a spec sized for ``table_bytes``. Doubling the count keeps rebucketing rare."""
        max_bucket_bytes = int(
            spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES))
        )
        num_buckets = self.count
        while num_buckets * max_bucket_bytes < table_bytes:
            num_buckets *= 2
        return replace(self, count=min(num_buckets, _get_max_buckets(spark)))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if it is redundant."""
        return df.repartition(self.count, *self.keys)

    def write(self, df: DataFrame, path: str) -> None:
        writer = self.deal(df).write.bucketBy(self.count, *self.keys).sortBy(*self.keys)
        with _temp_table_name(df.sparkSession) as name:
            writer.saveAsTable(name, format="parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        keys = ", ".join(map(quoted, self.keys))
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.count} BUCKETS "
                f"LOCATION {to_sql_literal(path)}"
            )
            return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"wikiloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _get_max_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
