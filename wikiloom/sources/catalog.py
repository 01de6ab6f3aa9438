"""Publish tables and views to the Spark catalog so SQL users can query them by name."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def relation_name(schema: str, name: str) -> str:
    """Return the qualified name ``schema.name``, quoted for SQL."""
    return f"{quoted(schema)}.{quoted(name)}"


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a catalog schema if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {to_sql_literal(location)}"
    )


def publish_view(spark: SparkSession, relation: str, query: str) -> None:
    """Create or replace a view with schema evolution, so it picks up new source columns."""
    spark.sql(f"CREATE OR REPLACE VIEW {relation} WITH SCHEMA EVOLUTION AS {query}")


def publish_table(
    spark: SparkSession, relation: str, location: str, schema: StructType
) -> None:
    """Point the external catalog table ``relation`` at a Parquet folder.

    Raises ``ValueError`` for an existing managed table, because replacing it would delete its data.
    """
    if spark.catalog.tableExists(relation):
        if spark.catalog.getTable(relation).tableType != "EXTERNAL":
            raise ValueError(f"{relation} exists and is not an external table")
        if spark.table(relation).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {relation} SET LOCATION {to_sql_literal(location)}")
            return
        spark.sql(f"DROP TABLE {relation}")
    spark.catalog.createTable(relation, path=location, source="parquet", schema=schema)


def quoted(identifier: str) -> str:
    """Quote an identifier with backticks for use in SQL or ``col``."""
    return "`" + identifier.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
