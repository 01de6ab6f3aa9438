"""Schema evolution for tables with arbitrarily nested structs, arrays and maps.

Fields are matched by name, never by position. A change is accepted if and only if it is lossless
for both stored and incoming values.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    map_values,
)
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructField,
    StructType,
)

from wikiloom.sources.catalog import quoted

# Within each chain, a type can represent every value of the types before it.
_TYPE_WIDENINGS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)


class SchemaConflict(Exception):
    """Raised when the stored and incoming schemas are incompatible."""


def evolve_schema(
    stored: StructType, incoming: StructType, path_prefix: str = ""
) -> StructType:
    """Merge ``incoming`` into ``stored``, or raise ``SchemaConflict`` with the conflicting path.

    New fields must be nullable and are appended to their struct. The incoming schema may omit any
    nullable field. Numeric types are widened if one side needs more bits than the other.
    """
    fields = []
    for field in stored:
        path = path_prefix + field.name
        data_type = field.dataType
        if field.name in incoming.names:
            data_type = _common_type(data_type, incoming[field.name].dataType, path)
        elif not field.nullable:
            raise SchemaConflict(f"the load lacks required column {path}")
        fields.append(
            StructField(field.name, data_type, field.nullable, field.metadata)
        )
    for field in (field for field in incoming if field.name not in stored.names):
        path = path_prefix + field.name
        if not field.nullable:
            raise SchemaConflict(
                f"stored rows have no value for required column {path}"
            )
        if any(field.name.lower() == other.name.lower() for other in fields):
            raise SchemaConflict(
                f"column {path} differs from another in nothing but case"
            )
        fields.append(field)
    return StructType(fields)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to an evolved schema. Missing fields are null; null structs and arrays stay null."""
    return df.to(schema.toNullable())


def enforce_not_null(df: DataFrame, schema: StructType) -> DataFrame:
    """Add assertions that fail at execution time on the first null that ``schema`` does not allow."""
    for field in schema:
        for path, null_check in _iter_null_checks(
            field.dataType, field.nullable, field.name
        ):
            has_null = coalesce(null_check(col(quoted(field.name))), lit(False))
            # Unlike rewriting the column, a filter preserves Spark's known partitioning and ordering.
            df = df.filter(
                assert_true(~has_null, f"required column {path} is null").isNull()
            )
    return df


def diff_schemas(before: StructType, after: StructType) -> list[str]:
    """Return the path and type of each leaf field that was added or widened in ``after``."""
    existing_leaves = set(_iter_leaf_fields(before, ""))
    return [
        leaf for leaf in _iter_leaf_fields(after, "") if leaf not in existing_leaves
    ]


def _common_type(stored: DataType, incoming: DataType, path: str) -> DataType:
    match stored, incoming:
        case StructType(), StructType():
            return evolve_schema(stored, incoming, f"{path}.")
        case ArrayType(), ArrayType():
            element_type = _common_type(
                stored.elementType, incoming.elementType, f"{path}[]"
            )
            return ArrayType(element_type, stored.containsNull)
        case MapType(), MapType() if stored.keyType == incoming.keyType:
            value_type = _common_type(stored.valueType, incoming.valueType, f"{path}[]")
            return MapType(stored.keyType, value_type, stored.valueContainsNull)
        case NullType(), _:
            return incoming
    if incoming in (stored, NullType()):
        return stored
    for widening_chain in _TYPE_WIDENINGS:
        if stored in widening_chain and incoming in widening_chain:
            return max(stored, incoming, key=widening_chain.index)
    type_change = f"from {stored.simpleString()} to {incoming.simpleString()}"
    raise SchemaConflict(f"column {path} has changed its type {type_change}")


def _iter_null_checks(
    data_type: DataType, nullable: bool, path: str
) -> Iterator[tuple[str, Callable[[Column], Column]]]:
    """Yield each non-nullable path with a predicate that detects a null at that path."""
    if not nullable:
        yield path, isnull
    match data_type:
        case StructType():
            for field in data_type:
                checks = _iter_null_checks(
                    field.dataType, field.nullable, f"{path}.{field.name}"
                )
                yield from (
                    (nested_path, _field_predicate(field.name, check))
                    for nested_path, check in checks
                )
        case ArrayType():
            checks = _iter_null_checks(
                data_type.elementType, data_type.containsNull, f"{path}[]"
            )
            yield from (
                (nested_path, _any_element_predicate(lambda value: value, check))
                for nested_path, check in checks
            )
        case MapType():
            checks = _iter_null_checks(
                data_type.valueType, data_type.valueContainsNull, f"{path}[]"
            )
            yield from (
                (nested_path, _any_element_predicate(map_values, check))
                for nested_path, check in checks
            )


def _field_predicate(
    name: str, predicate: Callable[[Column], Column]
) -> Callable[[Column], Column]:
    return lambda value: value.isNotNull() & predicate(value[name])


def _any_element_predicate(
    get_elements: Callable[[Column], Column], predicate: Callable[[Column], Column]
) -> Callable[[Column], Column]:
    return lambda value: exists(get_elements(value), lambda element: predicate(element))


def _iter_leaf_fields(data_type: DataType, path: str) -> Iterator[str]:
    match data_type:
        case StructType():
            for field in data_type:
                yield from _iter_leaf_fields(
                    field.dataType, f"{path}.{field.name}" if path else field.name
                )
        case ArrayType():
            yield from _iter_leaf_fields(data_type.elementType, f"{path}[]")
        case MapType():
            yield from _iter_leaf_fields(data_type.valueType, f"{path}[]")
        case _:
            yield f"{path} {data_type.simpleString()}"
