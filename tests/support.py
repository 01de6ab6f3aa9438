"""Test helpers for building small tables and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wikiloom.sources import schemas

START = datetime(2024, 6, 3, tzinfo=UTC)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with the input table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), schemas.INPUT_SCHEMAS[table_name]
    )


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in schemas.INPUT_SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(_to_arrow_table(table_name, rows), path)


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in schemas.INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(sql)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_order
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert rows match in any order, comparing floats approximately and ``payload`` as JSON."""
    assert len(actual) == len(expected)
    sorted_rows = (
        sorted(rows, key=lambda row: _order(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert list(actual_row) == list(expected_row)
        for column, value in expected_row.items():
            if column == "payload":
                assert json.loads(actual_row[column]) == json.loads(value)
            else:
                assert _values_match(
                    actual_row[column], value
                ), f"{column}: {actual_row} is not {expected_row}"


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(schemas.INPUT_SCHEMAS[table_name])
    )


def _order(values) -> list:
    key_values = (
        value for value in values if not isinstance(value, float | list | dict)
    )
    return [
        (type(value).__name__, 0 if value is None else value) for value in key_values
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
