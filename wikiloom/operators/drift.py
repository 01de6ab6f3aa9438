"""Schema drift detection: find incoming values with no matching column in the typed tables.

Known columns are broadcast, since schema inference limits their number. Unknown columns are never
collected to the driver, so records that use ids as keys are reported like any others. Values that
match the schema are filtered out map-side, so only mismatches are shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from wikiloom.functions.json_values import SCALAR_TYPES
from wikiloom.operators.json_nodes import explode_containers, create_root_nodes
from wikiloom.operators.typed_tables import SEPARATOR, Shape
from wikiloom.sources.inputs import create_local_df
from wikiloom.sources.scratch import stage

_KNOWN_COLUMNS_SCHEMA = (
    "table_name string, list_path array<string>, path array<string>, type string"
)


def detect_schema_drift(
    records: DataFrame, shapes: Sequence[Shape], key: str
) -> DataFrame:
    """Report ``record`` values not covered by ``shapes``, per ``key``, location and ``value_type``.

    A location is a ``table_name`` and ``column_name``; ``n_values`` counts the record's values there.
    ``change`` is ``new_type`` if the column is known, ``new_column`` if its table has other columns,
    and ``new_table`` otherwise. Nulls, empty objects and empty arrays never count as drift.
    """
    known_columns = create_local_df(
        records.sparkSession, list(_iter_known_columns(shapes)), _KNOWN_COLUMNS_SCHEMA
    )
    known_tables = known_columns.select("list_path", "table_name").distinct()
    known_paths = known_columns.select("path", lit(True).alias("has_column")).distinct()
    list_path_length_sql = (
        "nvl(array_max(transform(path, (step, n) -> if(step IS NULL, n + 1, 0))), 0)"
    )
    mismatches = (
        reduce(
            DataFrame.unionByName,
            _find_unmapped_scalars(create_root_nodes(records, key), known_columns),
        )
        .groupBy(key, "path", "type")
        .agg(count("*").alias("n_values"))
        .withColumn("list_path", F.slice("path", 1, expr(list_path_length_sql)))
        .join(broadcast(known_tables), "list_path", "left")
        .join(broadcast(known_paths), "path", "left")
    )
    new_table_name = concat_ws(SEPARATOR, lit(shapes[0].name), "list_path")
    column_path = F.slice("path", size("list_path") + 1, size("path"))
    change_type = when(col("has_column"), "new_type").when(
        isnotnull("table_name"), "new_column"
    )
    return mismatches.select(
        key,
        coalesce("table_name", new_table_name).alias("table_name"),
        array_join(column_path, SEPARATOR).alias("column_name"),
        col("type").alias("value_type"),
        change_type.otherwise("new_table").alias("change"),
        "n_values",
    )


def _iter_known_columns(shapes: Sequence[Shape]) -> Iterator[dict]:
    for shape in shapes:
        list_path = [segment for keys in shape.lists for segment in (*keys, None)]
        for field in shape.fields:
            path = [*list_path, *field.keys]
            yield {
                "table_name": shape.name,
                "list_path": list_path,
                "path": path,
                "type": field.type,
            }


def _find_unmapped_scalars(
    nodes: DataFrame, known_columns: DataFrame
) -> Iterator[DataFrame]:
    """Yield the scalars with no matching column, a few nesting levels at a time."""
    is_scalar_or_unexpanded = col("type").isin(*SCALAR_TYPES) | isnotnull("unopened")
    while True:
        exploded = explode_containers(nodes).filter(is_scalar_or_unexpanded)
        unmatched = stage(
            exploded.join(broadcast(known_columns), ["path", "type"], "left_anti")
        )
        yield unmatched.filter(isnull("unopened")).drop("unopened")
        nodes = unmatched.filter(isnotnull("unopened"))
        if nodes.isEmpty():
            return
