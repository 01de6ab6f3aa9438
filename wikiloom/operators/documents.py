"""Build documents from pages and split them into chunks for retrieval."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    col,
    concat_ws,
    current_timestamp,
    element_at,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

from wikiloom.functions.markup import (
    extract_heading_markup,
    html_to_text,
    split_at_headings,
)
from wikiloom.functions.text import word_count, word_count_sql, words
from wikiloom.operators.relational import (
    digest,
    lookup_join,
    with_columns_evaluated_once,
)
from wikiloom.settings import ChunkingConfig, ContentChunkingConfig
from wikiloom.sources.scratch import stage

# Page-to-document projection. Written as SQL because it also defines the catalog view.
DOCUMENT_COLUMNS = (
    "id AS document_id",
    "title",
    "content",
    "parent_id",
    "space_key",
    "space_name",
    "version",
    "updated",
    "bigint(size(ancestors)) AS depth",
    "bigint(size(labels)) AS label_count",
    f"{word_count_sql('content')} AS word_count",
)
CHUNK_COLUMNS = ("chunk_id", "document_id", "chunk_index", "title", "chunk_text")


def pages_to_documents(pages: DataFrame) -> DataFrame:
    """Return one document per page with its text and metadata, omitting markup and arrays."""
    return pages.selectExpr(*DOCUMENT_COLUMNS)


def split_into_word_windows(
    df: DataFrame, text_column: str, config: ChunkingConfig
) -> DataFrame:
    """Explode text into sliding windows with ``chunk_index``, ``chunk_text`` and ``word_count``.

    The windows cover every word, and each one includes at least one word beyond the previous
    window. Slicing happens after the explode to keep the cost linear in the text length.
    """
    stride = config.size - config.overlap
    num_words = size("_words")
    last_start = greatest(num_words - config.overlap, lit(1))
    starts = when(num_words > 0, sequence(lit(1), last_start, lit(stride)))
    chunk_words = F.slice("_words", col("_start"), config.size)
    return (
        df.withColumn("_words", words(col(text_column)))
        .select("*", posexplode(starts).alias("chunk_index", "_start"))
        .select(
            *(column for column in df.columns if column != text_column),
            col("chunk_index").cast("long"),
            array_join(chunk_words, " ").alias("chunk_text"),
            size(chunk_words).cast("long").alias("word_count"),
        )
    )


def chunk_documents(
    documents: DataFrame, config: ChunkingConfig, *extra_columns: str
) -> DataFrame:
    """Split document ``content`` into overlapping chunks, passing through ``extra_columns``."""
    texts = documents.select("document_id", "title", "content", *extra_columns)
    chunk_id = concat_ws("-", "document_id", "chunk_index")
    chunks = split_into_word_windows(texts, "content", config).withColumn(
        "chunk_id", chunk_id
    )
    return chunks.select(*CHUNK_COLUMNS, "word_count", *extra_columns)


def chunk_by_content(
    documents: DataFrame, config: ContentChunkingConfig, *extra_columns: str
) -> DataFrame:
    """Split documents like ``chunk_documents``, but with content-defined boundaries and no overlap.

    Each word's boundary hash is the MD5 of the n-gram ending at it. While the remaining words exceed
    the maximum chunk size, split at the lowest hash in the allowed size range (the first on ties).
    """
    texts = documents.select("document_id", "title", "content", *extra_columns)
    tokenized = with_columns_evaluated_once(texts, _words=words(col("content"))).drop(
        "content"
    )
    hashed = with_columns_evaluated_once(
        tokenized, _marks=_boundary_hashes(col("_words"), config)
    )
    bounds = _chunk_boundaries(col("_marks"), size("_words"), config)
    with_bounds = with_columns_evaluated_once(hashed, _bounds=bounds).drop("_marks")
    start = get("_bounds", col("chunk_index"))
    chunk_words = F.slice("_words", start + 1, col("_end") - start)
    ends = posexplode(array_remove("_bounds", 0)).alias("chunk_index", "_end")
    return with_bounds.select("*", ends).select(
        concat_ws("-", "document_id", "chunk_index").alias("chunk_id"),
        "document_id",
        col("chunk_index").cast("long"),
        "title",
        array_join(chunk_words, " ").alias("chunk_text"),
        (col("_end") - start).cast("long").alias("word_count"),
        *extra_columns,
    )


def chunk_sections(records: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Split page records at headings before chunking, so that no chunk spans two sections."""
    sections = records.select(
        col("id").alias("page_id"),
        posexplode(split_at_headings(col("content_html"))).alias("section", "piece"),
    ).withColumn("opening", extract_heading_markup(col("piece")))
    has_heading = (col("section") > 0) & isnotnull("opening")
    texts = with_columns_evaluated_once(
        sections,
        heading=when(has_heading, html_to_text(col("opening"))),
        text=html_to_text(col("piece")),
    ).select("page_id", col("section").cast("long"), "heading", "text")
    return split_into_word_windows(texts, "text", config).select(
        "page_id", "section", "chunk_index", "heading", "chunk_text"
    )


class RechunkResult(NamedTuple):
    rebuilt: DataFrame
    kept_document_ids: DataFrame
    removed_ids: DataFrame


def rechunk(
    documents: DataFrame,
    chunks: DataFrame,
    config: ChunkingConfig,
    previous_documents: DataFrame | None = None,
    full_refresh: bool = False,
) -> RechunkResult:
    """Incrementally rechunk documents that have no chunks or were edited after a chunk was built.

    Edits can arrive late. If ``previous_documents`` (the source of the existing chunks) is given,
    any document whose title or content changed is rechunked regardless of its timestamp.
    Set ``full_refresh`` to rechunk all documents after changing ``config``.

    New chunks have ``action`` set to ``rebuilt``. ``removed_ids`` lists every existing chunk that
    is not retained; its vectors are invalid even if a rebuilt chunk reuses the same id.
    """
    build_times = chunks.groupBy("document_id").agg(
        F.min("built_at").alias("first_built")
    )
    not_edited = isnull("updated") | (col("updated") <= col("first_built"))
    if previous_documents is not None:
        # A page with a future timestamp would otherwise be rechunked on every run.
        not_edited |= col("updated") > current_timestamp()
    up_to_date_ids = (
        documents.join(build_times, "document_id")
        .filter(not_edited)
        .select("document_id")
    )
    if previous_documents is not None:
        unchanged = _document_digests(documents).join(
            _document_digests(previous_documents), ["document_id", "digest"]
        )
        up_to_date_ids = up_to_date_ids.join(unchanged, "document_id", "left_semi")
    up_to_date_ids = stage(up_to_date_ids.filter(lit(not full_refresh)))
    pending_documents = documents.join(up_to_date_ids, "document_id", "left_anti")
    rebuilt = chunk_documents(pending_documents, config).withColumns(
        {"built_at": current_timestamp(), "action": lit("rebuilt")}
    )
    removed_ids = (
        lookup_join(chunks, up_to_date_ids, "document_id", "left_anti")
        .select("chunk_id")
        .distinct()
    )
    return RechunkResult(rebuilt, up_to_date_ids, removed_ids)


def kept_chunks(chunks: DataFrame) -> DataFrame:
    """Return distinct chunks with the same columns as rebuilt ones and ``action`` set to ``kept``."""
    derived_columns = {
        "word_count": word_count(col("chunk_text")),
        "action": lit("kept"),
    }
    return (
        chunks.select(*CHUNK_COLUMNS, "built_at")
        .distinct()
        .withColumns(derived_columns)
    )


def _boundary_hashes(word_array: Column, config: ContentChunkingConfig) -> Column:
    """Return the hash of each candidate boundary, or null if the text fits in a single chunk."""
    ngram_size = config.mark_words
    num_words = size(word_array)
    ends = when(num_words > config.longest, sequence(lit(config.shortest), num_words))
    return transform(
        ends,
        lambda end: md5(
            array_join(F.slice(word_array, end - ngram_size + 1, ngram_size), " ")
        ),
    )


def _chunk_boundaries(
    hashes: Column, num_words: Column, config: ContentChunkingConfig
) -> Column:
    """Return chunk boundaries as word offsets: 0, followed by the end offset of each chunk."""

    def append_boundary(bounds: Column, _: Column) -> Column:
        offset = element_at(bounds, -1)
        candidates = F.slice(hashes, offset + 1, config.longest - config.shortest + 1)
        min_position = array_position(candidates, array_min(candidates)).cast("int")
        next_bounds = array_append(bounds, offset + config.shortest - 1 + min_position)
        return when(num_words - offset > config.longest, next_bounds).otherwise(bounds)

    iterations = array_repeat(lit(0), (num_words / config.shortest).cast("int"))
    return array_append(
        aggregate(iterations, array(lit(0)), append_boundary), num_words
    )


def _document_digests(documents: DataFrame) -> DataFrame:
    return documents.select("document_id", digest(["title", "content"]))
