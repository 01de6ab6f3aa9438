"""Queries that parse API responses, raw records and markup into typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from wikiloom.functions import markup
from wikiloom.operators import records
from wikiloom.operators.pages import edges, get_latest_records, build_page_rows
from wikiloom.operators.responses import find_invalid_responses, explode_results
from wikiloom.plans import tables
from wikiloom.plans.loading import write_child_tables
from wikiloom.sources import schemas
from wikiloom.sources.inputs import read_table
from wikiloom.sources.store import Store

_ITEM_KEY = ("raw_id", "position")


def response_explode(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Explode valid responses into one row per element and quarantine the rest with a reason.

    Unlike a crawl, this includes every valid response, even for duplicate requests. Elements are
    neither unwrapped nor cleaned.
    """
    responses = read_table(spark, data_dir, "api_responses", spread=True)
    Store(spark, output).replace(
        tables.REJECTED_RESPONSES, find_invalid_responses(responses)
    )
    return explode_results(responses).drop("value")


def payload_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pages from raw records, envelopes and batches, with the rule that matched each.

    Payload formats vary by connector. Returns one row per item that contains a page, keyed by its
    raw record and its position in that record.
    """
    matched = _read_raw_items(spark, data_dir).filter(isnotnull("found_by"))
    return matched.select(*_ITEM_KEY, "found_by", col("id").alias("page_id"), "title")


def record_rejects(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine raw items that cannot be loaded as pages, with their payload and reject reason.

    Every item appears exactly once in either this result or ``page_records``, so nothing is
    silently dropped.
    """
    rejects = records.filter_rejected(_read_raw_items(spark, data_dir))
    raw = read_table(spark, data_dir, "raw_pages")
    quarantined = records.with_payloads(rejects, raw).select(
        *_ITEM_KEY, "space_key", "reason", "payload"
    )
    return (
        Store(spark, output)
        .replace(tables.REJECTED_RECORDS, quarantined)
        .drop("payload")
    )


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid raw item to a page table row, with plain text and default values.

    Rows are not deduplicated, so a page delivered twice has two rows. Only ancestors with both an
    id and a title are included, and the last of them is the parent.
    """
    return build_page_rows(_read_raw_records(spark, data_dir), *_ITEM_KEY).select(
        *_ITEM_KEY, *schemas.PAGES_SCHEMA.names
    )


def page_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one edge per ancestor of each valid raw item, with the ancestor's level.

    Ancestors need only an id here. The root is level 1, and an ancestor without an id leaves a gap
    in the level numbering.
    """
    all_edges = edges(_read_raw_records(spark, data_dir), *_ITEM_KEY)
    return all_edges.select(*_ITEM_KEY, "level", "page_id", "ancestor_id")


def page_child_tables(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the ancestors and labels of the latest landed pages to ordered child tables.

    The child tables let SQL users join on values that the page table stores as arrays. Returns
    their union, with ``child_table`` identifying each row's source.
    """
    store = Store(spark, output)
    with store.update() as update:
        write_child_tables(
            update, get_latest_records(read_table(spark, data_dir, "landed_pages"))
        )
    ancestors = store.read(tables.PAGE_ANCESTORS).withColumnRenamed(
        "ancestor_id", "element"
    )
    labels = store.read(tables.PAGE_LABELS).withColumnRenamed("label", "element")
    return ancestors.select(lit("ancestors").alias("child_table"), "*").unionByName(
        labels.withColumn("child_table", lit("labels")), allowMissingColumns=True
    )


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the body of every landed page to one line of plain text.

    This text is the input to chunking and embedding. Returns one row per landed record, with an
    empty string if the body is missing.
    """
    content = markup.html_to_text(col("body.storage.value")).alias("content")
    return read_table(spark, data_dir, "landed_pages", spread=True).select(
        "record_id", content
    )


def _read_raw_items(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "raw_pages", spread=True)
    return records.find_pages(records.split_batches(raw))


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.extract_page_fields(
        records.filter_accepted(_read_raw_items(spark, data_dir))
    )
