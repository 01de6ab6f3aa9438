"""Declarative data quality checks. All checks share one scan per table and a single shuffle."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    from_json,
    get,
    isnotnull,
    lit,
    when,
)

from wikiloom.sources.inputs import create_local_df

_CHECK_NAMES_SCHEMA = (
    "array<struct<table_name: string, column_name: string, check_name: string>>"
)


@dataclass(frozen=True)
class Check:
    """A check on one column, specified as ``table.column``. Build it with the functions below."""

    kind: str
    column: str
    listed_in: str | None = None
    values: tuple[str, ...] = ()


def not_null(column: str) -> Check:
    """Count the rows in which the column is null."""
    return Check("not_null", column)


def unique(column: str) -> Check:
    """Count the distinct non-null values that occur more than once."""
    return Check("unique", column)


def accepted_values(
    column: str, reference_column: str | None = None, values: Sequence[str] = ()
) -> Check:
    """Count the distinct non-null values found in neither ``reference_column`` nor ``values``."""
    return Check("accepted_values", column, reference_column, tuple(values))


def relationships(column: str, reference_column: str) -> Check:
    """Count the rows whose non-null value has no match in ``reference_column``."""
    return Check("relationships", column, reference_column)


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with its number of ``failures`` and whether it ``passed``.

    Each check is computed from row counts per value, partially aggregated before the shuffle.
    There are no joins, so skewed values add no extra cost.
    """
    check_names = from_json(
        lit(json.dumps([_describe_check(check) for check in checks])),
        _CHECK_NAMES_SCHEMA,
    )
    kind = get(check_names, "check")["check_name"]
    num_rows = col("rows")
    is_not_null = isnotnull("value")
    is_unmatched = is_not_null & ~col("listed")
    failures = (
        when((kind == "not_null") & ~is_not_null, num_rows)
        .when((kind == "unique") & is_not_null & (num_rows > 1), 1)
        .when((kind == "accepted_values") & is_unmatched, 1)
        .when((kind == "relationships") & is_unmatched, num_rows)
        .otherwise(0)
    )
    return (
        _collect_occurrences(tables, checks)
        .groupBy("check", "value")
        .agg(count_if("tested").alias("rows"), bool_or(~col("tested")).alias("listed"))
        .groupBy("check")
        .agg(F.sum(failures).alias("failures"))
        .select(get(check_names, "check").alias("names"), "failures")
        .select("names.*", "failures", (col("failures") == 0).alias("passed"))
    )


def _collect_occurrences(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return the values under test and the allowed values per ``check``, flagged by ``tested``."""
    exprs_by_table: dict[str, list[str]] = defaultdict(list)
    literal_rows = []
    for check_index, check in enumerate(checks):
        table, column = check.column.rsplit(".", 1)
        value_expr = (
            f"nvl2(`{column}`, '', NULL)" if check.kind == "not_null" else f"`{column}`"
        )
        exprs_by_table[table].append(
            _occurrence_expr(check_index, value_expr, tested=True)
        )
        if check.listed_in:
            table, column = check.listed_in.rsplit(".", 1)
            exprs_by_table[table].append(
                _occurrence_expr(check_index, f"`{column}`", tested=False)
            )
        # The null placeholder affects no counts and ensures a result row even for an empty table.
        literal_rows += [
            {"check": check_index, "value": v, "tested": False}
            for v in (None, *check.values)
        ]
    scans = [
        tables[name].selectExpr(f"inline(array({', '.join(exprs)}))")
        for name, exprs in exprs_by_table.items()
    ]
    literals = create_local_df(scans[0].sparkSession, literal_rows, scans[0].schema)
    return reduce(DataFrame.unionByName, scans, literals)


def _occurrence_expr(check_index: int, value_expr: str, tested: bool) -> str:
    return f"named_struct('check', {check_index}, 'value', string({value_expr}), 'tested', {tested})"


def _describe_check(check: Check) -> dict[str, str]:
    table, column = check.column.rsplit(".", 1)
    return {"table_name": table, "column_name": column, "check_name": check.kind}
