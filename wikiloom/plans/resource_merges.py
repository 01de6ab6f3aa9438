"""Merge loads of JSON records by key into typed parent and child tables.

A load may contain any subset of a resource. Each incoming record replaces the stored record and
its child rows at every depth, leaving other records unchanged. The schema evolves with the data: a
new JSON key adds a column and a new list adds a table, but existing columns keep their names and
types. A ``SchemaDriftPolicy`` can quarantine or reject records that would extend the schema.

All tables of a resource are bucketed by the root record's key, so child rows can be replaced
without a parent lookup and only the incoming load is shuffled.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, to_json

from wikiloom.operators.evolution import conform_to_schema
from wikiloom.operators.nesting import rebuild_records
from wikiloom.operators.relational import first_per_key
from wikiloom.operators.typed_tables import (
    DEFAULT_MAX_PATHS,
    ROW_PATH,
    Shape,
    make_names_unique,
    infer_table_shapes,
    build_typed_rows,
)
from wikiloom.plans.ingest import Crawl
from wikiloom.plans.merging import read_bucketed, merge
from wikiloom.plans.resources import SPACE_KEY, to_folder_name
from wikiloom.plans.screening import (
    ACCEPT_ALL,
    quarantine_table_name,
    apply_drift_policy,
)
from wikiloom.session import run_concurrently
from wikiloom.settings import SchemaDriftPolicy, WikiSource
from wikiloom.sources.scratch import scratch_scope, stage
from wikiloom.sources.store import Store, StoreSnapshot, StoreTransaction
from wikiloom.sources.wiki import WikiServer

# Together with the row path, this uniquely identifies a row. Root records have an empty path.
RECORD_KEY = "_record_key"


def merge_resources(
    store: Store,
    source: WikiSource,
    server: WikiServer,
    spaces: DataFrame,
    max_places: int = DEFAULT_MAX_PATHS,
    policy: SchemaDriftPolicy = ACCEPT_ALL,
) -> None:
    """Crawl each resource and merge its records, keeping the last listed record for each key."""
    loads = {
        r.name: Crawl(source.at(r), server, spaces).records(r) for r in source.resources
    }
    merge_records(store, loads, ["response_id", "position"], max_places, policy)


def merge_records(
    store: Store,
    loads: Mapping[str, DataFrame],
    order_columns: Sequence[str],
    max_places: int = DEFAULT_MAX_PATHS,
    policy: SchemaDriftPolicy = ACCEPT_ALL,
) -> None:
    """Merge each resource's load into its ``merged_NAME`` and ``merged_NAME__LIST`` tables.

    A load has ``record_key``, ``space_key``, a variant ``record``, and the ``order_columns`` that
    determine the latest row per key. If that row's record is null, the key is deleted. Records
    with a null key are kept in ``unkeyed_NAME`` until the resource's next load.

    The merge is idempotent and atomic across all tables.
    """

    def get_latest_records(txn: StoreTransaction, resource: str) -> DataFrame:
        return _stage_latest_records(txn, resource, loads[resource], order_columns)

    _merge_resources(store, list(loads), get_latest_records, max_places, policy)


def release_quarantined(
    store: Store,
    resources: Iterable[str],
    max_places: int = DEFAULT_MAX_PATHS,
    policy: SchemaDriftPolicy = ACCEPT_ALL,
) -> None:
    """Merge the quarantined records that ``policy`` now accepts."""

    def read_quarantined(txn: StoreTransaction, resource: str) -> DataFrame:
        return txn.read(quarantine_table_name(resource))

    pending_resources = [
        resource
        for resource in resources
        if store.count(quarantine_table_name(resource))
    ]
    _merge_resources(store, pending_resources, read_quarantined, max_places, policy)


def read_merged_tables(store: StoreSnapshot, resource: str) -> dict[str, DataFrame]:
    """Return a resource's tables keyed by inferred name, with bucketing preserved for joins."""
    # The catalog drops column metadata, which holds the inferred column names, so restore it.
    return {
        shape.name: conform_to_schema(read_bucketed(store, table), store.schema(table))
        for table, shape in _load_shapes(store, resource).items()
    }


def read_merged_records(store: StoreSnapshot, resource: str) -> DataFrame:
    """Return the ``record_key``, ``space_key`` and JSON ``payload`` of each current record."""
    if not (shapes := _load_shapes(store, resource)):
        raise LookupError(
            f"the store at {store.root} has no merged resource {resource!r}"
        )
    tables = {shape: read_bucketed(store, table) for table, shape in shapes.items()}
    return rebuild_records(tables, RECORD_KEY, SPACE_KEY).toDF(
        "record_key", "space_key", "payload"
    )


def _merge_resources(
    store: Store,
    resources: Sequence[str],
    get_load: Callable[[StoreTransaction, str], DataFrame],
    max_places: int,
    policy: SchemaDriftPolicy,
) -> None:
    with scratch_scope(store.spark), store.update() as txn:

        def prepare_load(resource: str) -> tuple[DataFrame, list[Shape]]:
            known_shapes = list(_load_shapes(txn, resource).values())
            records = apply_drift_policy(
                txn, resource, get_load(txn, resource), RECORD_KEY, known_shapes, policy
            )
            return records, infer_table_shapes(
                _filter_non_null_records(records), resource, max_places, known_shapes
            )

        prepared_loads = run_concurrently(
            store.spark, *(partial(prepare_load, resource) for resource in resources)
        )
        merge_tasks = {}
        for resource, (records, shapes) in zip(resources, prepared_loads, strict=True):
            incoming_keys = records.select(RECORD_KEY)
            for table, shape in _save_shapes(
                txn, resource, shapes, [*txn, *merge_tasks]
            ).items():
                rows = build_typed_rows(_filter_non_null_records(records), shape)
                merge_tasks[table] = partial(
                    merge, txn, table, rows, [RECORD_KEY], deleted=incoming_keys
                )
        run_concurrently(store.spark, *merge_tasks.values())


def _stage_latest_records(
    txn: StoreTransaction, resource: str, load: DataFrame, order_columns: Sequence[str]
) -> DataFrame:
    load = stage(
        load.select(
            col("record_key").cast("string"), "space_key", *order_columns, "record"
        )
    )
    unkeyed = load.filter(isnull("record_key")).withColumn("payload", to_json("record"))
    txn.replace(f"unkeyed_{resource}", unkeyed.drop("record_key", "record"))
    keyed = load.filter(isnotnull("record_key"))
    return stage(
        first_per_key(
            keyed, ["record_key"], [desc(column) for column in order_columns]
        ).select(
            col("record_key").alias(RECORD_KEY),
            col("space_key").alias(SPACE_KEY),
            lit("").alias(ROW_PATH),
            "record",
        )
    )


def _filter_non_null_records(records: DataFrame) -> DataFrame:
    return records.filter(isnotnull("record"))


def _load_shapes(store: StoreSnapshot, resource: str) -> dict[str, Shape]:
    """Return a resource's table shapes keyed by stored table name, oldest first."""
    saved = store.progress(f"shapes.{resource}", {})
    return {table: Shape.from_json(shape) for table, shape in saved.items()}


def _save_shapes(
    txn: StoreTransaction, resource: str, shapes: list[Shape], reserved_names: list[str]
) -> dict[str, Shape]:
    """Save the evolved shapes and name any new tables. Existing shapes must come first."""
    existing_names = list(_load_shapes(txn, resource))
    new_names = (
        to_folder_name(f"merged_{shape.name}")
        for shape in shapes[len(existing_names) :]
    )
    shapes_by_table = dict(
        zip(
            existing_names + make_names_unique(new_names, reserved_names, str.lower),
            shapes,
            strict=True,
        )
    )
    txn.save_progress(
        f"shapes.{resource}", {table: asdict(s) for table, s in shapes_by_table.items()}
    )
    return shapes_by_table
