"""Queries that generate, validate and compress chunk embeddings."""

from pyspark.sql import DataFrame, SparkSession

from wikiloom.operators import compression, embeddings, inventory
from wikiloom.plans import embed, stable_index, tables, vector_space
from wikiloom.queries.inputs import open_seeded_store, read_stored_corpus
from wikiloom.settings import DEFAULT_SETTINGS, Settings
from wikiloom.sources.inputs import read_table, read_tables
from wikiloom.sources.scratch import stage
from wikiloom.sources.store import Store


def embed_chunks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Embed every chunk together with its title and overwrite the vector table.

    Returns the new table, with one row per chunk. This is a full refresh, so run it after changing
    the encoder.
    """
    store = open_seeded_store(spark, data_dir, output, tables.CHUNKS, tables.VECTORS)
    return embed.embed_all(store, settings).select(
        "chunk_id", "input_chars", "embedding"
    )


def embed_changed_chunks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update the vector table, embedding only chunks whose vector is missing, invalid or stale.

    Returns the new table, with exactly one row per chunk and the action taken for it.
    """
    store = open_seeded_store(spark, data_dir, output, tables.CHUNKS, tables.VECTORS)
    return embed.embed_changed(store, settings).select(
        "chunk_id", "action", "embedding"
    )


def edit_stable_index(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Index the landed loads in order, with stable chunk boundaries so edits reuse most vectors.

    Returns every chunk in the final index. ``embedded_load`` is the load that embedded the chunk:
    the earliest since which its page has continuously had that title and that chunk.
    """
    store = Store(spark, output)
    stable_index.index_loads(
        store, read_table(spark, data_dir, "landed_pages"), settings
    )
    return stable_index.read_indexed_chunks(store).drop("chunk_id")


def embed_questions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Embed every logged question with the same encoder used for chunks.

    Returns one row per request. Any embedding already in the log is ignored.
    """
    asks = (
        read_table(spark, data_dir, "ask_log").select("ask_id", "question").distinct()
    )
    return embeddings.embed_questions(asks, settings.models.encoder).drop("question")


def compact_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Deduplicate the vector table to the latest row per chunk and flag unsearchable vectors.

    If the latest vector is invalid, it is kept and flagged, because an earlier one may encode text
    that has since changed.
    """
    store = open_seeded_store(spark, data_dir, output, tables.VECTORS)
    return embed.compact_vectors(store, settings).drop("embedding", "embedded_at")


def orphan_embeddings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the input vectors only if all their chunks exist; otherwise return the orphan rows.

    This enforces a foreign key constraint, which Parquet lacks. An empty result means it holds.
    """
    store = open_seeded_store(spark, data_dir, output, tables.CHUNKS)
    vectors = read_table(spark, data_dir, "chunk_embeddings")
    try:
        orphans = embed.replace_vectors(store, vectors).limit(0)
    except embed.OrphanVectorsError as error:
        orphans = error.rows
    return orphans.select("vector_id", "chunk_id", "embedded_at")


def index_coverage(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report search index coverage per space, including what is missing or stale.

    Each chunk is counted once, by vector status. A page is searchable if at least one of its chunks
    has a valid vector, even a stale one.
    """
    inputs = read_tables(
        spark, data_dir, "stored_pages", "wiki_chunks", "chunk_embeddings"
    )
    return inventory.index_coverage(*inputs, settings.models.dimension)


def cluster_chunk_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    topics: int = 16,
) -> DataFrame:
    """Cluster the chunks into topics by cosine similarity and save the centroids.

    Returns one row per searchable chunk, with its topic and its cosine similarity to that topic's
    centroid. At most 2% of chunks are closer to another centroid.
    """
    corpus = read_stored_corpus(spark, data_dir, settings)
    return vector_space.cluster_topics(
        Store(spark, output), corpus, topics, settings.models.dimension
    )


def quantize_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the vectors quantized to one byte per value, nearly preserving cosine similarities.

    Returns one row per searchable chunk. ``fidelity`` is the cosine similarity between the
    quantized vector and the original.
    """
    quantized = compression.quantize(read_stored_corpus(spark, data_dir, settings))
    return Store(spark, output).replace(tables.QUANTIZED_VECTORS, quantized)


def reduce_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit, save and apply the projection that halves the dimensionality with minimal loss.

    Returns one row per searchable chunk, with its reduced vector and the fraction of its squared
    norm retained. Use ``apply_projection`` to project questions the same way.
    """
    store = Store(spark, output)
    dimension = settings.models.dimension
    corpus = stage(read_stored_corpus(spark, data_dir, settings))
    vector_space.fit_projection(store, corpus, dimension, dimension // 2)
    return vector_space.apply_projection(store, corpus)
