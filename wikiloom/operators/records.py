"""Parse semi-structured JSON records into page records.

A record is a single item or a batch of items, and an item is a page or an envelope around one.
Parsing needs no shuffle and never fails on bad input: invalid items get a rejection reason instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_filter,
    map_keys,
    posexplode,
    struct,
    transform,
    when,
)

from wikiloom.functions.instants import parse_instant
from wikiloom.functions.json_values import (
    is_object,
    is_truthy,
    json_elements,
    json_get,
    get_field,
    scalar_text,
    string_value,
    whole_number,
)
from wikiloom.operators.pages import with_derived_columns
from wikiloom.operators.relational import lookup_join, with_columns_evaluated_once

# The keys under which connectors wrap a page, in priority order.
ENVELOPE_KEYS = ("data", "item", "record", "value", "payload", "page", "result")

_JSON_ARRAY_PATTERN = r"\A\s*\["

# Casting to this schema makes mistyped containers null, as if missing, and preserves leaf types.
_PAGE_SCHEMA = """struct<
    id: variant,
    title: variant,
    body: struct<storage: struct<value: variant>>,
    ancestors: array<struct<id: variant, title: variant>>,
    space: struct<name: variant>,
    metadata: struct<labels: struct<results: array<struct<name: variant>>>>,
    version: struct<number: variant, `when`: variant>
>"""


def split_batches(records: DataFrame) -> DataFrame:
    """Explode each ``payload`` into one row per ``item``, with its zero-based ``position``.

    A JSON array yields its elements; anything else is a single item. An empty array yields an
    empty object, so that it is reported as having no page instead of being silently dropped.
    """
    payload = col("payload")
    items = coalesce(
        when(
            payload.rlike(r"\A[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z"), array(lit("{}"))
        ),
        when(payload.rlike(_JSON_ARRAY_PATTERN), json_elements(payload)["json"]),
        array(payload),
    )
    exploded = records.select("*", posexplode(items).alias("position", "item"))
    return exploded.withColumn("position", col("position").cast("long")).drop("payload")


def with_payloads(items: DataFrame, records: DataFrame) -> DataFrame:
    """Join the original ``payload`` back onto a subset of ``split_batches`` items by ``raw_id``.

    Keeping the column through the explode would duplicate a batch for each of its items.
    """
    batches = records.filter(col("payload").rlike(_JSON_ARRAY_PATTERN)).select(
        "raw_id", "payload"
    )
    joined = lookup_join(items, batches, "raw_id", "left")
    return joined.withColumn("payload", coalesce("payload", "item"))


def find_pages(
    items: DataFrame,
    json_column: str = "item",
    parsed_column: str | None = None,
    whole: bool = False,
) -> DataFrame:
    """Extract each item's ``page``, along with its ``id`` and ``title`` as strings.

    ``found_by`` names the first rule that matched, and is null if none did:

    * ``self``: the item has an ``id`` key.
    * ``named``: one of the ``ENVELOPE_KEYS`` holds an object with a truthy id.
    * ``scan``: another value or array element is such an object; the first in the JSON is used.

    ``reason`` is the rejection reason, or null for a valid item. If the JSON is already parsed,
    ``parsed_column`` names that column. ``page`` has the fields ``extract_page_fields`` needs,
    or is a variant with all of its original fields if ``whole`` is set.
    """
    json = col(json_column)
    value = col("_value")
    members = col("_members")
    is_page = get_field(value, "id").isNotNull()
    envelope_values = transform(lit(list(ENVELOPE_KEYS)), lambda key: members[key])
    page_members = map_filter(
        members, lambda _, member: _first_with_id(_as_array(member)).isNotNull()
    )
    first_page_key = get(
        array_intersect(json_object_keys(json), map_keys(page_members)), 0
    )
    scan_candidates = _as_array(members[first_page_key])
    with_candidates = (
        items.withColumn(
            "_value", col(parsed_column) if parsed_column else json_get(json)
        )
        .withColumn("_members", when(~is_page, value.try_cast("map<string, variant>")))
        .withColumns(
            {
                "_self": when(is_page, value),
                "_named": when(members.isNotNull(), _first_with_id(envelope_values)),
                "_scan": when(members.isNotNull(), _first_with_id(scan_candidates)),
            }
        )
        .withColumn(
            "_page", coalesce("_self", "_named", "_scan").try_cast(_PAGE_SCHEMA)
        )
    )
    page_id = scalar_text(col("_page.id"))
    output_columns = {
        "page": coalesce("_self", "_named", "_scan") if whole else col("_page"),
        "id": page_id,
        "title": scalar_text(col("_page.title")),
        "found_by": when(isnotnull("_self"), "self")
        .when(isnotnull("_named"), "named")
        .when(isnotnull("_scan"), "scan"),
        "reason": when(json.isNull(), "null_payload")
        .when(value.isNull(), "bad_json")
        .when(~is_object(value), "not_object")
        .when(isnull("_page"), "no_page")
        .when(page_id.isNull(), "null_id")
        .when(isnull("_page.title"), "no_title"),
    }
    return with_columns_evaluated_once(with_candidates, **output_columns).select(
        *items.columns, *output_columns
    )


def extract_page_fields(pages: DataFrame) -> DataFrame:
    """Flatten the ``page`` struct from ``find_pages`` into the columns of a page record.

    A missing key yields the column's default. A null or mistyped leaf value yields null.
    """
    ancestors = coalesce("page.ancestors", array())
    label_names = coalesce("page.metadata.labels.results.name", array())
    valid_ancestors = F.filter(
        ancestors,
        lambda ancestor: is_truthy(ancestor["id"]) & is_truthy(ancestor["title"]),
    )
    fields = {
        "content_html": _read_leaf("body.storage.value", scalar_text, ""),
        "ancestors": transform(valid_ancestors, _stringify_ancestor),
        "path": transform(
            ancestors["id"], lambda id_: when(is_truthy(id_), scalar_text(id_))
        ),
        "space_name": _read_leaf("space.name", scalar_text, ""),
        "labels": transform(F.filter(label_names, is_truthy), scalar_text),
        "version": _read_leaf("version.number", whole_number, 0),
        "updated": parse_instant(string_value(col("page.version.when"))),
    }
    return with_derived_columns(pages.withColumns(fields).drop("page"))


def filter_accepted(items: DataFrame) -> DataFrame:
    return items.filter(isnull("reason"))


def filter_rejected(items: DataFrame) -> DataFrame:
    return items.filter(isnotnull("reason"))


def _first_with_id(candidates: Column) -> Column:
    return get(
        F.filter(candidates, lambda candidate: is_truthy(get_field(candidate, "id"))), 0
    )


def _as_array(value: Column) -> Column:
    return coalesce(value.try_cast("array<variant>"), array(value))


def _stringify_ancestor(ancestor: Column) -> Column:
    return struct(
        *(scalar_text(ancestor[field]).alias(field) for field in ("id", "title"))
    )


def _read_leaf(
    path: str, convert: Callable[[Column], Column], default: str | int
) -> Column:
    leaf = col(f"page.{path}")
    return when(leaf.isNull(), default).otherwise(convert(leaf))
