"""Bucketed merges that avoid shuffling the target table.

The target table is bucketed and sorted by its key. Only the incoming rows are shuffled into
matching buckets. Each task then reads one stored file, drops rows with incoming keys, and writes
the next version of that file. A table that has a different layout or has outgrown its buckets is
rebucketed on its next merge.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wikiloom.operators.evolution import (
    diff_schemas,
    conform_to_schema,
    evolve_schema,
    enforce_not_null,
)
from wikiloom.operators.relational import exclude_ids
from wikiloom.sources.buckets import BucketSpec
from wikiloom.sources.inputs import create_local_df
from wikiloom.sources.paths import HadoopPath
from wikiloom.sources.store import StoreSnapshot, StoreTransaction

logger = logging.getLogger(__name__)


def merge(
    update: StoreTransaction,
    table: str,
    incoming: DataFrame,
    keys: Sequence[str],
    declared: StructType | None = None,
    deleted: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``incoming``, replacing all rows with matching keys, and return the updated table.

    Existing rows whose keys are in ``deleted`` are also removed. The table is created if needed,
    and its schema evolves to fit the incoming schema. That schema is ``declared`` if given;
    otherwise all incoming columns are treated as nullable.
    """
    schema = declared or incoming.schema.toNullable()
    buckets = _choose_buckets(update, table, keys)
    merged = incoming
    if table in update:
        schema = evolve_schema(update.schema(table), schema)
        if added_fields := diff_schemas(update.schema(table), schema):
            logger.info("The table %s gains %s", table, ", ".join(added_fields))
        keys_to_remove = incoming.select(*keys)
        if deleted is not None:
            keys_to_remove = keys_to_remove.union(deleted)
        retained_rows = _bucketed_join(
            conform_to_schema(read_bucketed(update, table), schema),
            keys_to_remove,
            buckets,
            "anti",
        )
        merged = buckets.deal(conform_to_schema(incoming, schema)).unionByName(
            retained_rows
        )
    return update.replace(
        table,
        enforce_not_null(conform_to_schema(merged, schema), schema),
        schema,
        buckets,
    )


def refresh_derived_table(
    update: StoreTransaction,
    table: str,
    new_rows: DataFrame,
    retained_keys: DataFrame,
    transform_retained: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rewrite a derived table as ``new_rows`` plus the retained existing rows, and return it.

    ``retained_keys`` selects the rows to keep and must contain only the key columns.
    ``transform_retained`` maps those rows to the columns of ``new_rows``. It may also group by the
    key, which needs no shuffle.
    """
    buckets = _choose_buckets(update, table, retained_keys.columns)
    retained_rows = transform_retained(
        _bucketed_join(read_bucketed(update, table), retained_keys, buckets, "semi")
    )
    return update.replace(
        table, buckets.deal(new_rows).unionByName(retained_rows), buckets=buckets
    )


def delete(update: StoreTransaction, table: str, ids: DataFrame, *columns: str) -> None:
    """Delete rows where any of ``columns`` matches one of ``ids``, preserving the bucketing."""
    schema = update.schema(table)
    buckets = update.buckets(table)
    if buckets and buckets.keys == columns and len(columns) == 1:
        retained_rows = _bucketed_join(
            read_bucketed(update, table), ids.toDF(*columns), buckets, "anti"
        )
    else:
        retained_rows = exclude_ids(update.read(table), ids, *columns)
    update.replace(table, conform_to_schema(retained_rows, schema), schema, buckets)


def rewrite_bucketed(update: StoreTransaction, table: str, keys: Sequence[str]) -> None:
    """Rewrite a table bucketed by ``keys``, so that even its first merge avoids shuffling it."""
    buckets = _choose_buckets(update, table, keys)
    update.replace(table, update.read(table), update.schema(table), buckets)


def read_bucketed(store: StoreSnapshot, table: str) -> DataFrame:
    """Read a table with its bucketing, if any, so that joins on the bucket key can use it."""
    if buckets := store.buckets(table):
        return buckets.read(store.spark, *store.locations(table), store.schema(table))
    return store.read(table)


def read_bucketed_columns(
    store: StoreSnapshot, table: str, schema_ddl: str
) -> DataFrame:
    """Read the columns in ``schema_ddl`` using ``read_bucketed``.

    Missing columns are filled with nulls. Returns an empty DataFrame if the table does not exist.
    """
    schema = StructType.fromDDL(schema_ddl)
    if table in store:
        return conform_to_schema(read_bucketed(store, table), schema)
    return create_local_df(store.spark, [], schema)


def union_matching_stored_rows(
    store: StoreSnapshot, table: str, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union ``incoming`` with stored rows sharing its keys, so the caller can resolve conflicts."""
    if table not in store:
        return incoming
    schema = evolve_schema(store.schema(table), incoming.schema.toNullable())
    matched_rows = read_bucketed(store, table).join(
        incoming.select(*keys), list(keys), "left_semi"
    )
    return conform_to_schema(incoming, schema).union(
        conform_to_schema(matched_rows, schema)
    )


def _bucketed_join(
    stored_df: DataFrame, keys_df: DataFrame, buckets: BucketSpec, how: str
) -> DataFrame:
    # A broadcast join would make Spark ignore the buckets and then shuffle the table on write.
    return buckets.deal(stored_df).join(
        buckets.deal(keys_df).hint("merge"), list(buckets.keys), how
    )


def _choose_buckets(
    store: StoreSnapshot, table: str, keys: Sequence[str]
) -> BucketSpec:
    buckets = BucketSpec.for_session(store.spark, keys)
    if table not in store:
        return buckets
    if (
        existing_buckets := store.buckets(table)
    ) and existing_buckets.keys == buckets.keys:
        buckets = existing_buckets
    size_bytes = sum(
        HadoopPath(store.spark, location).size() for location in store.locations(table)
    )
    return buckets.grown_for(store.spark, size_bytes)
