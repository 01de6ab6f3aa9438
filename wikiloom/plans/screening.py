"""Enforce a schema drift policy on a load of records before it is merged.

Inferred tables never drop columns, so one malformed record would widen them permanently. Such a
record can instead be quarantined in ``held_RESOURCE``, leaving its stored version unchanged, with
the drift reported in ``drift_RESOURCE``. Both tables track only the latest record per key. A
quarantined record is therefore always newer than the stored one, and merging it later never
reverts a load or a deletion.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, isnotnull, lit

from wikiloom.operators.drift import detect_schema_drift
from wikiloom.operators.evolution import SchemaConflict
from wikiloom.operators.typed_tables import Shape
from wikiloom.plans.merging import delete, merge
from wikiloom.session import run_concurrently
from wikiloom.settings import SchemaDriftPolicy
from wikiloom.sources.scratch import stage, stage_and_count
from wikiloom.sources.store import StoreTransaction

logger = logging.getLogger(__name__)

ACCEPT_ALL = SchemaDriftPolicy()


def quarantine_table_name(resource: str) -> str:
    return f"held_{resource}"


def drift_table_name(resource: str) -> str:
    return f"drift_{resource}"


def apply_drift_policy(
    txn: StoreTransaction,
    resource: str,
    load: DataFrame,
    key: str,
    shapes: Sequence[Shape],
    policy: SchemaDriftPolicy,
) -> DataFrame:
    """Check a load for drift against ``shapes`` and return the rows that the policy accepts.

    The load must be unique by ``key``. The first load with any values defines the schema and is
    accepted in full. A null ``record`` marks a deletion and is always accepted. Raises
    ``SchemaConflict`` if the policy refuses any of the drift.
    """
    quarantine_table = quarantine_table_name(resource)
    drift_table = drift_table_name(resource)
    incoming_keys = load.select(key)
    if policy == ACCEPT_ALL or not any(shape.fields for shape in shapes):
        for table in (
            table for table in (quarantine_table, drift_table) if table in txn
        ):
            delete(txn, table, incoming_keys, key)
        return load

    actions = create_map(*(lit(item) for rule in vars(policy).items() for item in rule))
    drift = detect_schema_drift(load.filter(isnotnull("record")), shapes, key)
    drift = stage(drift.withColumn("action", actions[col("change")]))
    if violation := drift.filter("action = 'refuse'").orderBy(*drift.columns).first():
        field_description = (
            f"{violation.table_name}.{violation.column_name} {violation.value_type}"
        )
        raise SchemaConflict(
            f"the {violation.change} {field_description} of record {violation[key]} is refused"
        )
    quarantined_keys, quarantined_count = stage_and_count(
        drift.filter("action = 'hold'").select(key).distinct()
    )
    if quarantined_count:
        logger.warning(
            "Holding back %d records; %s says why", quarantined_count, drift_table
        )
    accepted, *_ = run_concurrently(
        txn.spark,
        lambda: (
            stage(load.join(quarantined_keys, key, "left_anti"))
            if quarantined_count
            else load
        ),
        lambda: merge(
            txn,
            quarantine_table,
            load.join(quarantined_keys, key, "left_semi"),
            [key],
            deleted=incoming_keys,
        ),
        lambda: merge(txn, drift_table, drift, [key], deleted=incoming_keys),
    )
    return accepted
