"""Column expressions for parsing JSON with an unreliable schema.

Values are parsed as variants, which preserve distinctions that a typed ``from_json`` loses: a
missing key vs. a null, ``0`` vs. ``"0"``, and an object vs. a string containing one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    lit,
    lower,
    named_struct,
    nvl2,
    schema_of_variant,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import StructType, VariantType

from wikiloom.functions.instants import parse_rfc_3339

SCALAR_TYPES = ("boolean", "bigint", "double", "timestamp", "string")

# Falsy values as serialized by Spark's to_json.
_FALSY = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")
_END_SENTINEL = "end of document"


def json_get(text: Column, path: str = "", as_type: str = "variant") -> Column:
    """Extract the value at ``path``, e.g. ``.results``; null unless all of ``text`` is valid JSON."""
    # Spark ignores trailing content after the first value. Wrapping the text in an array that ends
    # with a sentinel makes such content detectable.
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
        is_valid &= try_variant_get(parsed, "$[2]", "variant").isNull()
        return when(is_valid, try_variant_get(parsed, f"$[0]{path}", as_type))

    return get(transform(array(wrapped), extract_if_valid), 0)


def json_elements(text: Column, key: str | None = None) -> Column:
    """Return the elements of the top-level array, or the one under ``key``; null if there is none.

    Each element is a struct of its variant ``value`` and its ``json`` string. Variants sort their
    keys, so an object's JSON string comes from a second parse that preserves the key order.
    """
    values = json_get(text, f".{key}" if key else "", "array<variant>")
    if key:
        raw_elements = from_json(text, f"`{key}` array<string>")[key]
    else:
        raw_elements = from_json(text, "array<string>")

    def build_element(value: Column, raw_json: Column) -> Column:
        json = when(is_object(value), raw_json).otherwise(to_json(value))
        return struct(value.alias("value"), json.alias("json"))

    return zip_with(values, raw_elements, build_element)


def json_select(text: Column, selector: str) -> Column:
    """Return the values matching a selector such as ``results[*].labels[*]``, in document order.

    Missing values and values of the wrong type are skipped without affecting their siblings.
    """
    first_path, *middle_paths, last_path = selector.split("[*]")

    def extract_path(values: Column, path: str, as_type: str) -> Column:
        extracted = transform(
            values, lambda value: try_variant_get(value, f"${path}", as_type)
        )
        return F.filter(extracted, isnotnull)

    values = json_get(text, f".{first_path}", "array<variant>")
    for middle_path in middle_paths:
        values = flatten(extract_path(values, middle_path, "array<variant>"))
    return extract_path(values, last_path, "variant") if last_path else values


def get_field(value: Column, key: str) -> Column:
    """Return an object's ``key`` field: SQL null if it is missing, JSON null if it is null."""
    return try_variant_get(value, f"$.{key}", "variant")


def is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def get_nested_field(value: Column, keys: Sequence[str]) -> Column:
    """Like ``get_field``, but traverse nested objects and allow any characters in the keys."""
    schema = reduce(
        lambda inner_type, key: StructType().add(key, inner_type),
        keys[::-1],
        VariantType(),
    )
    return reduce(Column.getField, keys, value.try_cast(schema))


def wrap_as_object(value: Column) -> Column:
    """Return objects unchanged and wrap any other value as ``{"value": ...}``."""
    wrapped = to_variant_object(named_struct(lit("value"), value))
    return when(is_object(value), value).otherwise(wrapped)


def json_type(value: Column) -> Column:
    """Return ``object``, ``array``, ``null`` or one of ``SCALAR_TYPES``; SQL null if missing.

    Only integer literals that fit in 64 bits are ``bigint``; all other numbers are ``double``.
    Strings that are valid RFC 3339 date-times are ``timestamp``.
    """
    variant_type = schema_of_variant(value)
    text_type = nvl2(cast_scalar(value, "timestamp"), lit("timestamp"), lit("string"))
    return (
        when(is_object(value), "object")
        .when(value.try_cast("array<struct<>>").isNotNull(), "array")
        .when(is_variant_null(value), "null")
        .when(variant_type == "STRING", text_type)
        .when(variant_type.isin("BOOLEAN", "BIGINT"), lower(variant_type))
        .when(value.isNotNull(), "double")
    )


def cast_scalar(value: Column, sql_type: str) -> Column:
    """Cast a value to ``sql_type``; null on a type mismatch. Timestamps also count as strings."""
    if sql_type == "timestamp":
        return parse_rfc_3339(value.cast("string"))
    type_pattern = "DECIMAL|DOUBLE" if sql_type == "double" else sql_type.upper()
    return when(_has_type(value, type_pattern), value.try_cast(sql_type))


def is_truthy(value: Column) -> Column:
    """Check whether a value is present and is not null, false, zero or empty."""
    return ~coalesce(to_json(value), lit("null")).isin(*_FALSY)


def scalar_text(value: Column) -> Column:
    """Cast a JSON string or number to a string; return null for any other type."""
    return when(_has_type(value, "STRING|BIGINT|DECIMAL|DOUBLE"), value.cast("string"))


def string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(_has_type(value, "STRING"), value.cast("string"))


def whole_number(value: Column) -> Column:
    """Cast an integral number that fits in 64 bits to a long; return null for anything else."""
    return when(_has_type(value, r"BIGINT|DECIMAL\(\d+,0\)"), value.try_cast("long"))


def _has_type(value: Column, type_pattern: str) -> Column:
    return schema_of_variant(value).rlike(f"^(?:{type_pattern})")
