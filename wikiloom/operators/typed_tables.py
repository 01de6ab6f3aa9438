"""Normalize JSON records with no declared schema into typed parent and child tables.

Each record becomes a row. Nested objects are flattened by joining their keys with ``__``, and every
list, at any depth, becomes a child table ``TABLE__COLUMN`` with one row per element. A record or
element that is not an object is wrapped as ``{"value": ...}``. A column takes the most common type
of its values; values of any other type go to ``COLUMN__v_TYPE``, so none is coerced or lost.

Schema inference is one aggregation that counts values by path and type, and only those counts are
collected to the driver. Each table is then a projection of the records, so no record is shuffled.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    posexplode,
    when,
)

from wikiloom.functions.json_values import (
    SCALAR_TYPES,
    wrap_as_object,
    cast_scalar,
    get_nested_field,
)
from wikiloom.operators.json_nodes import explode_containers, create_root_nodes
from wikiloom.sources.catalog import to_sql_literal, quoted
from wikiloom.sources.scratch import stage

SEPARATOR = "__"
# A child row's path has the form "<parent path>/<list index>".
ROW_PATH, PARENT_PATH, LIST_INDEX = LINKS = ("_row_path", "_parent_path", "_list_index")
DEFAULT_MAX_PATHS = 5000

# Column metadata key for the inferred name, which may not be a valid Parquet column name.
_RULE_NAME = "inferred_name"

KeyPath = tuple[str, ...]


class TooManyPathsError(ValueError):
    """Raised when records have too many distinct paths, for example when ids are used as keys."""


@dataclass(frozen=True)
class Field:
    """A column holding the values of one ``type`` at the path ``keys``.

    ``column`` differs from ``name`` only if the name is empty or has a case-insensitive collision.
    """

    name: str
    keys: KeyPath
    type: str
    column: str


@dataclass(frozen=True)
class Shape:
    """A table schema. ``lists`` holds the key path to each nested list, relative to its parent."""

    name: str
    lists: tuple[KeyPath, ...]
    fields: tuple[Field, ...]

    @classmethod
    def from_json(cls, data: dict) -> "Shape":
        """Deserialize ``dataclasses.asdict`` output, restoring tuples that JSON turned into lists."""
        fields = (
            Field(**field | {"keys": tuple(field["keys"])}) for field in data["fields"]
        )
        return cls(data["name"], tuple(map(tuple, data["lists"])), tuple(fields))


def infer_table_shapes(
    records: DataFrame,
    name: str,
    max_places: int = DEFAULT_MAX_PATHS,
    existing_shapes: Iterable[Shape] = (),
) -> list[Shape]:
    """Infer table schemas from the variant column ``record``. The root table, ``name``, is first.

    Ties between equally common types are broken alphabetically. If different keys flatten to the
    same name, as in ``{"a__b": 1, "a": {"b": 2}}``, the later in key order gets a numeric suffix.
    Raises ``TooManyPathsError`` for more than ``max_places`` combinations of path and type.

    Schema evolution is additive. Tables and columns in ``existing_shapes`` keep their names, types
    and order even if the most common type has changed, so existing queries do not break.
    """
    existing = {shape.lists: shape for shape in existing_shapes}
    type_counts = {list_paths: defaultdict(Counter) for list_paths in ((), *existing)}
    for (path, dtype), count in _count_types_by_path(records, max_places).items():
        *list_paths, keys = _split_path_at_lists(path + (None,) * (dtype == "array"))
        for depth in range(len(list_paths)):
            type_counts.setdefault(tuple(list_paths[: depth + 1]), defaultdict(Counter))
        if dtype in SCALAR_TYPES:
            type_counts[tuple(list_paths)][keys][dtype] += count
    new_tables = sorted(type_counts.keys() - existing.keys())
    base_names = (
        SEPARATOR.join((name, *sum(list_paths, ()))) for list_paths in new_tables
    )
    names = make_names_unique(base_names, (shape.name for shape in existing.values()))
    new_shapes = (
        Shape(name, list_paths, ())
        for name, list_paths in zip(names, new_tables, strict=True)
    )
    reserved = ["", *LINKS, *records.drop("record").columns]
    shapes = [
        _evolve_shape(shape, type_counts[shape.lists], reserved)
        for shape in (*existing.values(), *new_shapes)
    ]
    if (
        sum(len(shape.fields) or 1 for shape in shapes[1:]) + len(shapes[0].fields)
        > max_places
    ):
        raise TooManyPathsError(
            f"the tables of {name} have grown beyond {max_places} places and types"
        )
    return shapes


def build_typed_rows(records: DataFrame, shape: Shape) -> DataFrame:
    """Build one table's rows from records with ``record`` and ``_row_path`` columns.

    Other input columns are passed through to every table. Child rows also include their parent's
    path and their list index.
    """
    passthrough_cols = [
        name for name in records.columns if name not in ("record", ROW_PATH)
    ]
    rows = records.select(
        *passthrough_cols, ROW_PATH, wrap_as_object(col("record")).alias("record")
    )
    for keys in shape.lists:
        elements = get_nested_field(col("record"), keys).try_cast("array<variant>")
        rows = rows.select(
            *passthrough_cols,
            col(ROW_PATH).alias(PARENT_PATH),
            posexplode(elements).alias(LIST_INDEX, "record"),
        ).select(
            *passthrough_cols,
            concat_ws("/", PARENT_PATH, LIST_INDEX).alias(ROW_PATH),
            PARENT_PATH,
            col(LIST_INDEX).cast("long"),
            wrap_as_object(col("record")).alias("record"),
        )
    base_cols = rows.columns[:-1]
    value_cols = {
        field.keys: f"_value_{index}" for index, field in enumerate(shape.fields)
    }
    rows = rows.withColumns(
        {
            column: get_nested_field(col("record"), keys)
            for keys, column in value_cols.items()
        }
    )
    timestamp_paths = {
        field.keys for field in shape.fields if field.type == "timestamp"
    }

    def cast_field(field: Field) -> Column:
        raw_value = col(value_cols[field.keys])
        value = cast_scalar(raw_value, field.type)
        if field.type == "string" and field.keys in timestamp_paths:
            value = when(cast_scalar(raw_value, "timestamp").isNull(), value)
        return value.alias(field.column, metadata={_RULE_NAME: field.name})

    return rows.select(*base_cols, *map(cast_field, shape.fields))


def cells(table: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot a typed table to one row per value, with ``column_name`` and ``as_TYPE`` columns.

    An input row with no values produces a single row with nulls in those columns.
    """

    def build_cell_sql(name: str, column: str, column_type: str) -> str:
        values = {
            dtype: column if dtype == column_type else "NULL" for dtype in SCALAR_TYPES
        }
        struct_fields = (
            f"'as_{dtype}', {dtype}({value})" for dtype, value in values.items()
        )
        struct_sql = f"named_struct('column_name', {to_sql_literal(name)}, {', '.join(struct_fields)})"
        return f"if({column} IS NULL, NULL, {struct_sql})"

    cells_sql = ", ".join(
        build_cell_sql(
            field.metadata[_RULE_NAME],
            quoted(field.name),
            field.dataType.simpleString(),
        )
        for field in table.schema
        if _RULE_NAME in field.metadata
    )
    values = expr(
        f"inline_outer(array_compact(array({cells_sql or build_cell_sql('', 'NULL', '')})))"
    )
    return table.select(*passthrough_cols, values)


def make_names_unique(
    names: Iterable[str],
    reserved: Iterable[str] = (),
    normalize: Callable[[str], str] = str,
) -> list[str]:
    """Add a numeric suffix to duplicate or ``reserved`` names, compared after ``normalize``."""
    names = list(names)
    used = set(map(normalize, reserved))
    requested, result = set(map(normalize, names)), []
    for name in names:
        candidate, suffix = name, 1
        while normalize(candidate) in used or (
            suffix > 1 and normalize(candidate) in requested
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        used.add(normalize(candidate))
        result.append(candidate)
    return result


def _count_types_by_path(records: DataFrame, max_places: int) -> Counter:
    """Count scalars and empty containers by path and type."""
    counts = Counter()
    nodes = create_root_nodes(records)
    while True:
        nodes = explode_containers(nodes)
        groups = (
            nodes.groupBy("path", "type", isnull("unopened"))
            .count()
            .take(max_places + 1)
        )
        counts.update(
            {(tuple(path), dtype): n for path, dtype, is_leaf, n in groups if is_leaf}
        )
        if max(len(groups), len(counts)) > max_places:
            raise TooManyPathsError(
                f"over {max_places} places and types, such as {groups[-1].path}"
            )
        if all(is_leaf for _, _, is_leaf, _ in groups):
            return counts
        nodes = stage(nodes.filter(isnotnull("unopened")))


def _split_path_at_lists(path: Sequence[str | None]) -> list[KeyPath]:
    parts: list[KeyPath] = [()]
    for key in path:
        parts += [()] if key is None else [(*parts.pop(), key)]
    return parts


def _evolve_shape(
    shape: Shape, type_counts: dict[KeyPath, Counter], reserved: Sequence[str]
) -> Shape:
    """Return ``shape`` with a field added for each new path and type in ``type_counts``."""
    primary_specs = []
    alternate_specs = []
    existing_types = defaultdict(set)
    for field in shape.fields:
        existing_types[field.keys].add(field.type)
    for keys, counts in sorted(type_counts.items()):
        name = SEPARATOR.join(keys)
        new_types = sorted(
            sorted(counts.keys() - existing_types[keys]), key=counts.get, reverse=True
        )
        if not existing_types[keys]:
            primary_specs.append((name, keys, new_types.pop(0)))
        alternate_specs += [
            (f"{name}{SEPARATOR}v_{dtype}", keys, dtype) for dtype in new_types
        ]
    specs = primary_specs + alternate_specs
    names = make_names_unique(
        (name for name, _, _ in specs), (field.name for field in shape.fields)
    )
    columns = make_names_unique(
        names, [*reserved, *(f.column for f in shape.fields)], str.lower
    )
    new_fields = (
        Field(name, keys, dtype, column)
        for name, (_, keys, dtype), column in zip(names, specs, columns, strict=True)
    )
    return Shape(shape.name, shape.lists, (*shape.fields, *new_fields))
