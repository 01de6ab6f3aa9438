"""Read input tables stored as ``NAME.parquet`` in a data directory."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wikiloom.session import prepare_session
from wikiloom.sources import schemas
from wikiloom.sources.paths import HadoopPath

# Spark's default split size. Inputs with this much data per core already scan in parallel.
_SPLIT_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` before expensive per-row work to repartition a table that has too few input
    splits to use all cores. Tables that already scan in parallel are not repartitioned.
    """
    path = table_path(data_dir, name)
    df = prepare_session(spark).read.schema(schemas.INPUT_SCHEMAS[name]).parquet(path)
    if spread:
        num_cores = spark.sparkContext.defaultParallelism
        hadoop_path = HadoopPath(spark, path)
        if (
            hadoop_path.file_count() < num_cores
            and hadoop_path.size() < num_cores * _SPLIT_BYTES
        ):
            return df.repartition(num_cores)
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def create_local_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a small, single-partition DataFrame that can be read without a Python worker."""
    nullable_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(nullable_schema))
    return spark.createDataFrame(arrow_table, nullable_schema).coalesce(1)
