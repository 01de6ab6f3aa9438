"""Generate chunk embeddings and validate stored vectors.

The vector table may contain multiple rows per chunk. The most recently inserted row takes
precedence, even if it is invalid and an earlier one is valid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    current_timestamp,
    desc,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from wikiloom.functions.text import prepend_title
from wikiloom.functions.vectors import (
    USABLE,
    is_usable_vector,
    l2_norm,
    vector_status,
    vector_sum,
)
from wikiloom.models.encoders import Encoder
from wikiloom.operators.relational import (
    first_per_key,
    lookup_join,
    with_columns_evaluated_once,
)
from wikiloom.sources.scratch import stage_unless_broadcastable

# A mean of unit vectors with a norm below this is treated as zero, to allow for rounding error.
_NORM_EPSILON = 1e-12


def embed_chunks(chunks: DataFrame, encoder: Encoder) -> DataFrame:
    """Return the ``embedding`` and input text length of each distinct chunk."""
    texts = chunks.select("chunk_id", prepend_title().alias("text")).distinct()
    return texts.select(
        "chunk_id",
        length("text").cast("long").alias("input_chars"),
        encoder.encode(col("text")).alias("embedding"),
    )


def embed_questions(questions: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode the unmodified ``question`` text into the ``embedding`` column."""
    return questions.withColumn("embedding", encoder.encode(col("question")))


def get_latest_vectors(vectors: DataFrame) -> DataFrame:
    """Return the latest row per chunk. A table without ``vector_id`` is assumed deduplicated."""
    keyed_vectors = vectors.filter(isnotnull("chunk_id"))
    if "vector_id" not in vectors.columns:
        return keyed_vectors
    return first_per_key(keyed_vectors, ["chunk_id"], [desc("vector_id")])


def get_searchable_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Return ``chunk_id`` and ``embedding`` for each chunk whose latest vector is valid.

    Chunks with multiple versions are found using only the two id columns. Knowing that set's size,
    Spark broadcasts it when small, which avoids shuffling embeddings. Compacted tables skip this.
    """
    latest = vectors.filter(isnotnull("chunk_id"))
    if "vector_id" in vectors.columns and "versions" not in vectors.columns:
        multi_version_chunks = stage_unless_broadcastable(
            latest.groupBy(col("chunk_id").alias("revised_id"))
            .agg(F.min("vector_id").alias("first"), F.max("vector_id").alias("last"))
            .filter("first < last")
        )
        is_superseded = expr("chunk_id = revised_id AND vector_id < last")
        latest = latest.join(multi_version_chunks, is_superseded, "left_anti")
    return latest.filter(is_usable_vector(col("embedding"), dimension)).select(
        "chunk_id", "embedding"
    )


def with_documents(
    vectors: DataFrame, chunks: DataFrame, *extra_columns: str
) -> DataFrame:
    """Inner join vectors to their chunks, adding ``document_id`` and ``extra_columns``."""
    chunk_lookup = chunks.select(
        "chunk_id", "document_id", *extra_columns
    ).dropDuplicates(["chunk_id"])
    return vectors.join(chunk_lookup, "chunk_id")


def compact(vectors: DataFrame, dimension: int) -> DataFrame:
    """Return the latest vector per chunk, with its ``versions`` count and validation state."""
    row = struct("vector_id", "embedding", "embedded_at")
    embedding = col("embedding")
    return (
        vectors.filter(isnotnull("chunk_id"))
        .groupBy("chunk_id")
        .agg(max_by(row, "vector_id").alias("last"), count("*").alias("versions"))
        .select("chunk_id", "last.*", "versions")
        .withColumn("dimension", array_size(embedding).cast("long"))
        .withColumn("state", vector_status(embedding, dimension))
        .withColumn("norm", when(col("state") == USABLE, l2_norm(embedding)))
    )


def find_orphan_vectors(vectors: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return vectors that reference a missing chunk. As with a foreign key, nulls are allowed."""
    keyed_vectors = vectors.filter(isnotnull("chunk_id"))
    return lookup_join(
        keyed_vectors, chunks.select("chunk_id").distinct(), "chunk_id", "left_anti"
    )


def with_vector_status(
    chunks: DataFrame, vectors: DataFrame, dimension: int
) -> DataFrame:
    """Return each distinct chunk with its stored vector and that vector's ``status``.

    The status is ``missing``, ``faulty``, ``outdated`` (older than the chunk) or ``ready``.
    """
    validated = vectors.withColumn(
        "usable", is_usable_vector(col("embedding"), dimension)
    )
    latest = get_latest_vectors(validated).select(
        "chunk_id", "embedding", "embedded_at", "usable"
    )
    status = (
        when(isnull("usable"), "missing")
        .when(~col("usable"), "faulty")
        .when(col("embedded_at") < col("built_at"), "outdated")
        .otherwise("ready")
    )
    joined = chunks.dropDuplicates(["chunk_id"]).join(latest, "chunk_id", "left")
    return joined.withColumn("status", status).drop("usable")


def embed_pending_chunks(
    chunks: DataFrame, vectors: DataFrame, encoder: Encoder, dimension: int
) -> DataFrame:
    """Embed chunks whose vector status is not ``ready``. Other chunks are not sent to the encoder.

    ``action`` records whether the vector was ``added``, ``repaired`` or ``refreshed``.
    """
    statuses = with_vector_status(chunks, vectors, dimension).withColumn(
        "action", _embedding_action()
    )
    pending = statuses.filter(col("status") != "ready").select("chunk_id", "action")
    texts = lookup_join(
        chunks.select("chunk_id", prepend_title().alias("text")), pending, "chunk_id"
    )
    return texts.distinct().select(
        "chunk_id",
        "action",
        encoder.encode(col("text")).alias("embedding"),
        current_timestamp().alias("embedded_at"),
    )


def kept_vectors(vectors: DataFrame) -> DataFrame:
    """Return each chunk's latest vector in the ``embed_pending_chunks`` schema, marked ``kept``."""
    action = lit("kept").alias("action")
    return get_latest_vectors(vectors).select(
        "chunk_id", action, "embedding", "embedded_at"
    )


def compute_document_vectors(chunk_vectors: DataFrame, dimension: int) -> DataFrame:
    """Average the normalized chunk vectors per ``document_id``, dropping means that are zero."""
    with_scale = with_columns_evaluated_once(
        chunk_vectors, scale=1 / l2_norm(col("embedding"))
    )
    sums = with_scale.groupBy("document_id").agg(
        vector_sum("embedding", dimension, "scale").alias("total"),
        count("*").alias("chunks"),
    )
    means = with_columns_evaluated_once(
        sums, embedding=transform("total", lambda x: x / col("chunks"))
    )
    return means.filter(l2_norm(col("embedding")) > _NORM_EPSILON).select(
        "document_id", "embedding"
    )


def _embedding_action() -> Column:
    status = col("status")
    return (
        when(status == "missing", "added")
        .when(status == "faulty", "repaired")
        .when(status == "outdated", "refreshed")
    )
