"""Maintain an incremental index that re-encodes only the chunks affected by an edit.

With fixed-size windows, inserting one word shifts every later chunk of the page. This index uses
content-defined chunking, so boundaries realign shortly after an edit. A chunk with the same title
and text as an existing chunk of the same page reuses that chunk's vector.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    unhex,
)

from wikiloom.functions.markup import html_to_text
from wikiloom.functions.text import null_to_empty, prepend_title
from wikiloom.operators.documents import chunk_by_content
from wikiloom.operators.pages import parse_landed_records, deduplicate_per_load
from wikiloom.operators.relational import (
    repartition_across_cores,
    with_columns_evaluated_once,
)
from wikiloom.plans import tables
from wikiloom.plans.merging import read_bucketed_columns
from wikiloom.plans.page_index import (
    to_vector_rows,
    check_and_record_index_config,
    replace_pages,
)
from wikiloom.settings import DEFAULT_SETTINGS, Settings
from wikiloom.sources.scratch import scratch_scope, stage, stage_and_count
from wikiloom.sources.store import Store, StoreSnapshot, StoreTransaction

logger = logging.getLogger(__name__)

_LAST_LOAD_KEY = "stable_index.last_load"
_VECTORS_SCHEMA = "chunk_id string, embedding array<float>, embedded_load long"


def index_loads(
    store: Store, landed: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Index all landed loads after the last checkpoint, in order.

    Each load is committed atomically, so an interrupted run resumes at the first uncommitted load.
    """
    if (last_load_id := store.progress(_LAST_LOAD_KEY)) is not None:
        landed = landed.filter(col("load_id") > last_load_id)
    with scratch_scope(store.spark):
        records = deduplicate_per_load(parse_landed_records(landed))
        pending = stage(
            records.select("id", "title", "content_html", "load_id"), "load_id"
        )
        for (load_id,) in sorted(pending.select("load_id").distinct().collect()):
            with scratch_scope(store.spark), store.update() as txn:
                index_pages(
                    txn, pending.filter(col("load_id") == load_id), load_id, settings
                )
                txn.save_progress(_LAST_LOAD_KEY, load_id)


def index_pages(
    txn: StoreTransaction,
    records: DataFrame,
    load_id: int,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Replace page chunks, given one row per page with ``id``, ``title`` and ``content_html``.

    Unchanged pages are skipped before HTML conversion, and a load with no changed pages writes
    nothing. A vector's ``embedded_load`` is the ID of the load that encoded it.
    """
    check_and_record_index_config(txn, settings.content_chunking, settings.models)
    changed, changed_count = stage_and_count(_find_changed_pages(txn, records))
    logger.info("Load %d changes %d pages of the index", load_id, changed_count)
    if not changed_count:
        return
    page_ids = changed.select("document_id")
    chunks = chunk_by_content(
        changed, settings.content_chunking, "page_digest"
    ).withColumns(
        {
            "text_digest": _hash_title_and_text("chunk_text"),
            "built_at": current_timestamp(),
        }
    )
    existing_vectors = _read_existing_vectors(txn, page_ids)
    joined = stage(
        chunks.join(existing_vectors, ["document_id", "text_digest"], "left")
    )
    encoded = joined.filter(isnull("embedding")).withColumns(
        {
            "embedding": settings.models.encoder.encode(prepend_title()),
            "embedded_load": lit(load_id).cast("long"),
        }
    )
    vectors = to_vector_rows(
        joined.filter(isnotnull("embedding")).union(encoded), "embedded_load"
    )
    replace_pages(txn, page_ids, joined.select(*chunks.columns), vectors)


def read_indexed_chunks(store: StoreSnapshot) -> DataFrame:
    """Return every indexed chunk with its vector and the ID of the load that encoded it."""
    chunk_schema = (
        "chunk_id string, document_id string, chunk_index long, chunk_text string"
    )
    chunks = read_bucketed_columns(store, tables.CHUNKS, chunk_schema)
    return chunks.join(
        read_bucketed_columns(store, tables.VECTORS, _VECTORS_SCHEMA), "chunk_id"
    )


def _find_changed_pages(store: StoreSnapshot, records: DataFrame) -> DataFrame:
    """Return new pages and pages whose title or HTML has changed, converted to plain text."""
    indexed = read_bucketed_columns(
        store, tables.CHUNKS, "document_id string, page_digest binary, chunk_index long"
    ).filter("chunk_index = 0")
    pages = records.withColumnRenamed("id", "document_id")
    pages = pages.withColumn("page_digest", _hash_title_and_text("content_html"))
    changed = pages.join(indexed, ["document_id", "page_digest"], "left_anti")
    text = html_to_text(col("content_html"))
    converted = with_columns_evaluated_once(
        repartition_across_cores(changed, "document_id"), content=text
    )
    return converted.select("document_id", "title", "content", "page_digest")


def _read_existing_vectors(store: StoreSnapshot, page_ids: DataFrame) -> DataFrame:
    """Return one indexed vector per distinct title and chunk text for each of the given pages."""
    chunks = read_bucketed_columns(
        store, tables.CHUNKS, "document_id string, text_digest binary, chunk_id string"
    )
    return (
        chunks.join(page_ids, "document_id", "left_semi")
        .groupBy("document_id", "text_digest")
        .agg(F.min("chunk_id").alias("chunk_id"))
        .join(read_bucketed_columns(store, tables.VECTORS, _VECTORS_SCHEMA), "chunk_id")
        .drop("chunk_id")
    )


def _hash_title_and_text(text_column: str) -> Column:
    title = null_to_empty("title")
    return unhex(sha2(concat_ws(":", length(title), title, text_column), 256))
