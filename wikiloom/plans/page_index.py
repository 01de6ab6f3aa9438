"""Updating the chunks of selected pages while keeping derived tables consistent.

The store records the chunking config of its chunks, as it does the encoder of its vectors, so that
chunks from different configs are never silently mixed in one table.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wikiloom.plans import tables
from wikiloom.plans.embed import check_encoder, record_encoder
from wikiloom.plans.merging import read_bucketed_columns, delete, merge
from wikiloom.session import run_concurrently
from wikiloom.settings import ChunkingConfig, ContentChunkingConfig, ModelConfig
from wikiloom.sources.store import StoreSnapshot, StoreTransaction

_CHUNKING_KEY = f"chunking.{tables.CHUNKS}"
_VECTOR_COLUMNS = {"embedding", "codes"}


class ChunkingMismatchError(Exception):
    """Raised when the recorded chunking config differs from the one in use."""


def record_chunking(
    update: StoreTransaction, chunking: ChunkingConfig | ContentChunkingConfig
) -> None:
    update.save_progress(_CHUNKING_KEY, vars(chunking))


def has_chunking_changed(
    store: StoreSnapshot, chunking: ChunkingConfig | ContentChunkingConfig
) -> bool:
    """Return whether ``chunking`` differs from the recorded config.

    Externally created chunks have no recorded config and are treated as unchanged.
    """
    return store.progress(_CHUNKING_KEY) not in (None, vars(chunking))


def check_and_record_index_config(
    update: StoreTransaction,
    chunking: ChunkingConfig | ContentChunkingConfig,
    models: ModelConfig,
) -> None:
    """Record the chunking config and encoder before adding to the index, or raise on a mismatch."""
    if has_chunking_changed(update, chunking):
        raise ChunkingMismatchError(
            f"the chunks were cut by {update.progress(_CHUNKING_KEY)}, not {chunking}"
        )
    check_encoder(update, tables.VECTORS, models.signature)
    record_chunking(update, chunking)
    record_encoder(update, tables.VECTORS, models.signature)


def replace_pages(
    update: StoreTransaction, page_ids: DataFrame, chunks: DataFrame, vectors: DataFrame
) -> None:
    """Replace all chunks and vectors for each ``document_id`` in ``page_ids``.

    A page's existing chunks and vectors are deleted even if no replacements are given.
    """
    stored_chunks = read_bucketed_columns(
        update, tables.CHUNKS, "document_id string, chunk_id string"
    )
    stale_chunk_ids = stored_chunks.join(page_ids, "document_id", "left_semi").select(
        "chunk_id"
    )
    run_concurrently(
        update.spark,
        lambda: merge(update, tables.CHUNKS, chunks, ["document_id"], deleted=page_ids),
        lambda: merge(
            update, tables.VECTORS, vectors, ["chunk_id"], deleted=stale_chunk_ids
        ),
        lambda: drop_vectors(update, stale_chunk_ids, spare=tables.VECTORS),
    )


def list_vector_tables(store: StoreSnapshot) -> list[str]:
    """List all tables that hold chunk vectors, regardless of format or encoder."""

    def is_vector_table(table: str) -> bool:
        columns = set(store.schema(table).names)
        return (
            "chunk_id" in columns
            and "chunk_text" not in columns
            and bool(columns & _VECTOR_COLUMNS)
        )

    return [
        table
        for table in store
        if table != tables.DOCUMENT_INDEX and is_vector_table(table)
    ]


def drop_vectors(
    update: StoreTransaction, chunk_ids: DataFrame, spare: str | None = None
) -> None:
    """Delete the rows for ``chunk_ids`` from every vector table except ``spare``.

    Only tables with matching rows are rewritten.
    """

    def delete_matching_rows(table: str) -> None:
        if not update.read(table).join(chunk_ids, "chunk_id", "left_semi").isEmpty():
            delete(update, table, chunk_ids, "chunk_id")

    target_tables = (table for table in list_vector_tables(update) if table != spare)
    run_concurrently(
        update.spark, *(partial(delete_matching_rows, table) for table in target_tables)
    )


def to_vector_rows(embedded_chunks: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert chunks with an ``embedding`` column to vector table rows."""
    embedded_at = col("built_at").alias("embedded_at")
    return embedded_chunks.select("chunk_id", "embedding", embedded_at, *extra_columns)
