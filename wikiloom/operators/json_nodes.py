"""Flatten arbitrary JSON records into one row per value, without a shuffle.

Each node has a ``type`` and a ``path`` of keys, where null denotes an array element. Objects and
arrays are held in ``unopened`` until they are exploded. Child nodes inherit all other columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    map_entries,
    struct,
    transform,
)

from wikiloom.functions.json_values import wrap_as_object, json_type

# Nesting levels exploded per job. Deeper records require additional jobs.
_LEVELS_PER_JOB = 5


def create_root_nodes(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Create an unexploded root node for each value of the variant column ``record``."""
    return records.select(
        *passthrough_columns,
        array().cast("array<string>").alias("path"),
        lit("object").alias("type"),
        wrap_as_object(col("record")).alias("unopened"),
    )


def explode_containers(nodes: DataFrame) -> DataFrame:
    """Explode non-empty objects and arrays into child nodes, up to ``_LEVELS_PER_JOB`` deep."""

    def to_keyless_entry(element: Column) -> Column:
        return struct(
            lit(None).cast("string").alias("key"),
            wrap_as_object(element).alias("value"),
        )

    members = coalesce(
        map_entries(col("unopened").try_cast("map<string, variant>")),
        transform(col("unopened").try_cast("array<variant>"), to_keyless_entry),
    )
    passthrough_columns = nodes.drop("path", "type", "unopened").columns
    path = expr("if(member IS NULL, path, array_append(path, member.key)) AS path")
    node_type = coalesce(json_type(col("member.value")), "type").alias("type")
    nested_value = expr("if(type IN ('object', 'array'), value, NULL) AS unopened")
    for _ in range(_LEVELS_PER_JOB):
        nodes = (
            nodes.select(
                *passthrough_columns,
                "path",
                "type",
                explode_outer(members).alias("member"),
            )
            .select(*passthrough_columns, path, node_type, "member.value")
            .select(*passthrough_columns, "path", "type", nested_value)
        )
    return nodes
