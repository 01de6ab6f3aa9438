"""Rebuild nested JSON records from their typed parent and child tables.

Tables are merged bottom-up, with one aggregation per parent table. Each group holds one row and
its list elements, so it never spans more than one record. Every grouping key includes the record
key, so tables that are identically bucketed by it are not shuffled.
"""

import json
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from wikiloom.operators.typed_tables import (
    LIST_INDEX,
    PARENT_PATH,
    ROW_PATH,
    KeyPath,
    Shape,
)
from wikiloom.sources.catalog import quoted

_UTC_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Key under which the tables store non-object list elements.
_SCALAR_ELEMENT_KEY = "value"

# A key path and the row's serialized JSON at that path (null if absent).
_JsonFragment = tuple[KeyPath, Column]


def rebuild_records(tables: Mapping[Shape, DataFrame], *keys: str) -> DataFrame:
    """Return each record's JSON ``payload`` with the ``keys`` shared by all of its rows.

    Value paths and types are preserved, as are list order and length. Details the tables do not
    store are normalized: keys are sorted, timestamps are in UTC, and a ``{"value": x}`` element
    becomes ``x``. Nulls and empty containers are omitted from objects and written as null in
    lists.
    """
    (root,) = (shape for shape in tables if not shape.lists)
    rows, fragments = _join_child_lists(root, tables, keys)
    return rows.select(
        *keys,
        coalesce(_object_to_json(_members_to_json(fragments)), lit("{}")).alias(
            "payload"
        ),
    )


def _join_child_lists(
    shape: Shape, tables: Mapping[Shape, DataFrame], keys: KeyPath
) -> tuple[DataFrame, list[_JsonFragment]]:
    """Attach child list elements to each ``row``, and return the rows and their JSON fragments."""
    # Strip table qualifiers, since a union loses bucketing information for qualified columns.
    table = tables[shape].toDF(*tables[shape].columns)
    rows = table.select(
        *keys, ROW_PATH, struct(*map(quoted, table.columns)).alias("row")
    )
    fragments = [
        (field.keys, _scalar_to_json(col("row")[field.column]))
        for field in shape.fields
    ]
    list_aggs = []
    for child in (
        other for other in tables if other.lists and other.lists[:-1] == shape.lists
    ):
        name = f"list_{len(list_aggs)}"
        child_rows, child_fragments = _join_child_lists(child, tables, keys)
        element = struct(
            f"row.{LIST_INDEX}", _element_to_json(child_fragments).alias("text")
        ).alias(name)
        elements = child_rows.select(
            *keys, col("row")[PARENT_PATH].alias(ROW_PATH), element
        )
        rows = rows.unionByName(elements, allowMissingColumns=True)
        list_aggs.append(sort_array(collect_list(name))["text"].alias(name))
        fragments.append(
            (child.lists[-1], _wrap_in_brackets("[]", array_join(name, ",")))
        )
    if list_aggs:
        rows = rows.groupBy(*keys, ROW_PATH).agg(
            any_value("row", True).alias("row"), *list_aggs
        )
    return rows, fragments


def _members_to_json(fragments: list[_JsonFragment]) -> dict[str, Column]:
    """Map each top-level key to its JSON text. Per row, that is a scalar, list, object or null."""
    candidates = defaultdict(list)
    nested = defaultdict(list)
    for (first, *rest), text in fragments:
        if rest:
            nested[first].append((tuple(rest), text))
        else:
            candidates[first].append(text)
    for key, child_fragments in nested.items():
        candidates[key].append(_object_to_json(_members_to_json(child_fragments)))
    return {key: coalesce(*candidates[key]) for key in sorted(candidates)}


def _object_to_json(members: dict[str, Column]) -> Column:
    entries = (
        concat(lit(f"{json.dumps(key)}:"), text) for key, text in members.items()
    )
    return _wrap_in_brackets("{}", concat_ws(",", *entries))


def _element_to_json(fragments: list[_JsonFragment]) -> Column:
    members = _members_to_json(fragments)
    null_string = lit(None).cast("string")
    other_member = coalesce(
        null_string,
        *(text for keys, text in fragments if keys[0] != _SCALAR_ELEMENT_KEY),
    )
    unwrapped = coalesce(members.get(_SCALAR_ELEMENT_KEY, null_string), lit("null"))
    return when(other_member.isNull(), unwrapped).otherwise(_object_to_json(members))


def _scalar_to_json(value: Column) -> Column:
    # A JSON scalar never starts or ends with a bracket, so only the wrapper array's are trimmed.
    return when(
        value.isNotNull(), btrim(to_json(array(value), _UTC_JSON_OPTIONS), lit("[]"))
    )


def _wrap_in_brackets(brackets: str, content: Column) -> Column:
    """Wrap ``content`` in ``brackets``, or return null if it is null or empty.

    ``content`` is referenced only once to keep the plan from doubling at each nesting level.
    """

    def wrap(text: Column) -> Column:
        return when(text != "", concat(lit(brackets[0]), text, lit(brackets[1])))

    return get(transform(array(content), wrap), 0)
