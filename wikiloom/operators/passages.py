"""Extract code blocks and table rows as passages, since text conversion drops or flattens them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    create_map,
    explode_outer,
    flatten,
    forall,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from wikiloom.functions import markup
from wikiloom.operators.relational import with_columns_evaluated_once


def extract_code_and_table_passages(records: DataFrame) -> DataFrame:
    """Extract ``page_id``, ``kind``, ``position`` and ``passage`` from page record markup.

    A ``code`` passage is a verbatim CDATA section. A ``table_row`` passage prefixes each cell with
    its column header so the row is self-contained. Positions are 0-based per page and kind. Each
    page is parsed within its own row, without a shuffle.
    """
    body = col("content_html")
    extracted = with_columns_evaluated_once(
        records.select(col("id").alias("page_id"), body),
        code=markup.extract_cdata_sections(body),
        tables=transform(
            markup.elements(markup.strip_cdata(body), "table"), _parse_table_rows
        ),
    )
    converted = with_columns_evaluated_once(
        extracted,
        headed=transform("tables", lambda rows: forall(get(rows, 0), _is_header_cell)),
        texts=markup.nested_html_to_text(col("tables"), depth=3),
    )
    passages_by_kind = create_map(
        lit("code"),
        "code",
        lit("table_row"),
        flatten(zip_with("texts", "headed", _format_row_passages)),
    )
    return (
        converted.select(
            "page_id", explode_outer(passages_by_kind).alias("kind", "passages")
        )
        .select("page_id", "kind", posexplode("passages").alias("position", "passage"))
        .withColumn("position", col("position").cast("long"))
    )


def _parse_table_rows(table: Column) -> Column:
    rows = transform(
        markup.elements(table, "tr"), lambda row: markup.elements(row, "td", "th")
    )
    return F.filter(rows, lambda cells: size(cells) > 0)


def _is_header_cell(cell: Column) -> Column:
    return cell.ilike("<th%")


def _format_row_passages(rows: Column, headed: Column) -> Column:
    def prepend_header(cell: Column, column_index: Column) -> Column:
        header = get(get(rows, 0), column_index)
        return concat_ws(": ", when(headed & (header != ""), header), cell)

    data_rows = F.filter(rows, lambda _, row_index: ~headed | (row_index > 0))
    return transform(
        data_rows, lambda cells: array_join(transform(cells, prepend_header), "; ")
    )
