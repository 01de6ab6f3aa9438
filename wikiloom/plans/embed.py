"""Building, incrementally updating and compacting vector tables.

Vectors from different encoders are not comparable, so the store records which encoder produced each
table, and additions or searches with a different encoder are rejected. Externally created tables
have no encoder metadata and are not validated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from wikiloom.models.encoders import EncoderSignature
from wikiloom.operators import embeddings
from wikiloom.plans import tables
from wikiloom.plans.merging import refresh_derived_table
from wikiloom.settings import DEFAULT_SETTINGS, ModelConfig, Settings
from wikiloom.sources.scratch import stage
from wikiloom.sources.store import Store, StoreSnapshot, StoreTransaction


class OrphanVectorsError(Exception):
    """Raised when vectors reference missing chunks. ``rows`` holds the orphaned vectors."""

    def __init__(self, rows: DataFrame):
        super().__init__("some vectors name a chunk that is not in the chunk table")
        self.rows = rows


class EncoderMismatchError(Exception):
    """Raised when a vector table's recorded encoder differs from the one in use."""


def record_encoder(
    update: StoreTransaction, table: str, encoder: EncoderSignature | None
) -> None:
    update.save_progress(f"encoder.{table}", encoder)


def get_recorded_encoder(store: StoreSnapshot, table: str) -> EncoderSignature | None:
    recorded = store.progress(f"encoder.{table}")
    return EncoderSignature(*recorded) if recorded else None


def check_encoder(store: StoreSnapshot, table: str, encoder: EncoderSignature) -> None:
    if (recorded := get_recorded_encoder(store, table)) not in (None, encoder):
        raise EncoderMismatchError(f"{table} was made by {recorded}, not by {encoder}")


def open_corpus(
    store: StoreSnapshot, encoder: EncoderSignature, table: str = tables.VECTORS
) -> DataFrame:
    """Check that the query ``encoder`` matches the table and return its searchable vectors."""
    check_encoder(store, table, encoder)
    return embeddings.get_searchable_vectors(store.read(table), encoder.dimension)


def replace_vectors(
    store: Store,
    vectors: DataFrame,
    encoder: EncoderSignature | None = None,
    table: str = tables.VECTORS,
) -> DataFrame:
    """Create or replace a vector table, or raise if any vector references a missing chunk."""
    orphans = embeddings.find_orphan_vectors(vectors, store.read(tables.CHUNKS))
    # This check reads only the IDs, so it does not trigger any encoding in the ``vectors`` plan.
    if not orphans.isEmpty():
        raise OrphanVectorsError(orphans)
    with store.update() as update:
        record_encoder(update, table, encoder)
        return update.replace(table, vectors)


def embed_all(
    store: Store, settings: Settings = DEFAULT_SETTINGS, table: str = tables.VECTORS
) -> DataFrame:
    """Embed every chunk and overwrite a vector table.

    If the chunk table is published, the vector table is published in the same schema. Pass a
    different ``table`` to build a new encoder's index while the old one still serves queries.
    """
    vectors = embeddings.embed_chunks(
        store.read(tables.CHUNKS), settings.models.encoder
    )
    vectors = vectors.withColumn("embedded_at", current_timestamp())
    stored_vectors = replace_vectors(store, vectors, settings.models.signature, table)
    if schema := store.published_in(tables.CHUNKS):
        store.publish(table, schema)
    return stored_vectors


def embed_changed(store: Store, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Embed only chunks whose vector is missing, invalid or stale, keeping one vector per chunk."""
    check_encoder(store, tables.VECTORS, settings.models.signature)
    with store.update() as update:
        return upsert_vectors(update, encode_pending_chunks(update, settings.models))


def encode_pending_chunks(store: StoreSnapshot, models: ModelConfig) -> DataFrame:
    """Embed the chunks that need a new vector, staging the result to avoid recomputation."""
    chunks = store.read(tables.CHUNKS)
    vectors = store.read(tables.VECTORS)
    return stage(
        embeddings.embed_pending_chunks(
            chunks, vectors, models.encoder, models.dimension
        )
    )


def upsert_vectors(update: StoreTransaction, new_vectors: DataFrame) -> DataFrame:
    """Upsert ``new_vectors``, keep the latest vector of every other chunk, and return the table.

    The table is bucketed on write, so later refreshes do not shuffle the stored vectors.
    """
    chunk_ids = update.read(tables.CHUNKS).select("chunk_id")
    retained_ids = chunk_ids.join(
        new_vectors.select("chunk_id"), "chunk_id", "left_anti"
    )
    return refresh_derived_table(
        update, tables.VECTORS, new_vectors, retained_ids, embeddings.kept_vectors
    )


def compact_vectors(store: Store, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Drop superseded vectors and flag whether each remaining vector is searchable."""
    compacted = embeddings.compact(
        store.read(tables.VECTORS), settings.models.dimension
    )
    return store.replace(tables.VECTORS, compacted)
