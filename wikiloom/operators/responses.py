"""Validate and parse responses from the content endpoint.

A response is valid if its status is 200 and its body is a JSON object with a ``results`` array.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, isnull, posexplode, to_json, when

from wikiloom.functions.json_values import (
    json_elements,
    json_get,
    json_select,
    get_field,
    scalar_text,
)
from wikiloom.operators.relational import with_columns_evaluated_once

RESULTS_KEY = "results"


def with_result_count(responses: DataFrame, list_key: str = RESULTS_KEY) -> DataFrame:
    """Add ``result_count``: the size of the ``list_key`` array, or null for an invalid response."""
    results = json_get(col("body"), f".{list_key}", "array<struct<>>")
    count = when(col("http_status") == 200, array_size(results))
    return with_columns_evaluated_once(responses, result_count=count)


def find_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return the invalid responses, each with its failure ``reason``."""
    reason = (
        when(isnull("http_status"), "no_response")
        .when(col("http_status") != 200, "http_error")
        .when(json_get(col("body")).isNull(), "bad_json")
        .otherwise("no_results")
    )
    invalid_responses = with_result_count(responses).filter(isnull("result_count"))
    return invalid_responses.select(*responses.columns, reason.alias("reason"))


def explode_results(responses: DataFrame, list_key: str = RESULTS_KEY) -> DataFrame:
    """Explode valid responses into one row per result element, regardless of its type.

    ``payload`` is the element's JSON and ``value`` is its parsed form. ``page_id`` and ``title``
    are extracted from the element when present.
    """
    request_columns = ("space_key", "start_offset")
    elements = responses.filter(col("http_status") == 200).select(
        "response_id",
        *request_columns,
        posexplode(json_elements(col("body"), list_key)).alias("position", "element"),
    )
    value = col("element.value")
    return elements.select(
        "response_id",
        col("position").cast("long"),
        *request_columns,
        scalar_text(get_field(value, "id")).alias("page_id"),
        scalar_text(get_field(value, "title")).alias("title"),
        col("element.json").alias("payload"),
        value.alias("value"),
    )


def select_records(responses: DataFrame, selector: str, key_field: str) -> DataFrame:
    """Return one row per ``record`` matching ``selector``, with its JSON and ``key_field``."""
    source_columns = ("response_id", "space_key", "start_offset")
    exploded_records = posexplode(json_select(col("body"), selector)).alias(
        "position", "record"
    )
    return responses.select(*source_columns, exploded_records).select(
        *source_columns,
        col("position").cast("long"),
        scalar_text(get_field(col("record"), key_field)).alias("record_key"),
        to_json("record").alias("payload"),
        "record",
    )
