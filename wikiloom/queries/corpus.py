"""Build, validate and profile the document and chunk tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from wikiloom.functions.vectors import l2_norm
from wikiloom.operators import documents, inventory
from wikiloom.operators.checks import (
    accepted_values,
    not_null,
    relationships,
    run_checks,
    unique,
)
from wikiloom.operators.contexts import with_pages
from wikiloom.operators.pages import get_latest_records
from wikiloom.operators.passages import extract_code_and_table_passages
from wikiloom.operators.relational import lookup_join
from wikiloom.plans import curate, tables
from wikiloom.plans.embed import embed_all
from wikiloom.plans.purge import purge
from wikiloom.plans.refresh import refresh
from wikiloom.queries.inputs import open_seeded_store, build_replay_crawl
from wikiloom.settings import DEFAULT_SETTINGS, LayerSchemas, Settings
from wikiloom.sources.catalog import relation_name
from wikiloom.sources.inputs import read_table
from wikiloom.sources.scratch import stage
from wikiloom.sources.store import Store

RETRIEVAL_CHECKS = (
    not_null("stored_pages.title"),
    not_null("stored_pages.updated"),
    not_null("wiki_chunks.title"),
    not_null("wiki_chunks.chunk_text"),
    not_null("chunk_embeddings.chunk_id"),
    not_null("chunk_embeddings.embedding"),
    unique("stored_pages.id"),
    unique("wiki_chunks.chunk_id"),
    unique("chunk_embeddings.chunk_id"),
    accepted_values("stored_pages.space_key", "wiki_spaces.space_key"),
    relationships("stored_pages.parent_id", "stored_pages.id"),
    relationships("stored_hierarchy.page_id", "stored_pages.id"),
    relationships("stored_hierarchy.ancestor_id", "stored_pages.id"),
    relationships("wiki_chunks.document_id", "stored_pages.id"),
    relationships("chunk_embeddings.chunk_id", "wiki_chunks.chunk_id"),
)

# Schema names are trimmed, so surrounding whitespace in the configuration is ignored.
_LAYERED_SETTINGS = Settings(
    layers=LayerSchemas(
        staging=" stg_wiki ", intermediate="int_wiki", marts="analytics"
    )
)


def documents_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per stored page, with its depth, label count and word count.

    Pages without text or a title are retained so that documents and pages map one-to-one.
    """
    return documents.pages_to_documents(
        read_table(spark, data_dir, "stored_pages", spread=True)
    )


def document_chunks(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each document into overlapping word windows, each with the document title.

    The overlap keeps a sentence that spans a boundary intact in one chunk. A chunk ID combines
    the document ID and chunk index. Blank documents produce no chunks.
    """
    return documents.chunk_documents(documents_dim(spark, data_dir), settings.chunking)


def section_chunks(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Chunk the latest landed pages by section, attaching the heading to each chunk.

    This keeps chunks from mixing topics. Section 0 is the content before the first heading. Long
    sections are split into overlapping windows in the same way as documents.
    """
    latest_pages = get_latest_records(read_table(spark, data_dir, "landed_pages"))
    return documents.chunk_sections(latest_pages, settings.chunking)


def recover_code_and_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract code blocks and table rows from the latest landed pages as searchable passages.

    Plain-text conversion drops code and concatenates table cells. These passages preserve the text
    of each code block and label each cell with its column name.
    """
    return extract_code_and_table_passages(
        get_latest_records(read_table(spark, data_dir, "landed_pages"))
    )


def rechunk_changed_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update the chunk table, chunking only new or edited pages.

    Returns the updated table with each chunk marked ``kept`` or ``rebuilt``. Chunks of deleted
    pages are dropped, and all dropped IDs are written to a separate table.
    """
    store = open_seeded_store(spark, data_dir, output, tables.PAGES, tables.CHUNKS)
    chunks = curate.refresh_chunks(store, settings)
    return chunks.select(
        "document_id", "chunk_id", "chunk_index", "title", "chunk_text", "action"
    )


def publish_curated_layers(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = _LAYERED_SETTINGS,
) -> DataFrame:
    """Publish the staging, intermediate and mart layers to the catalog and report their sizes.

    The first two layers are views and the marts are tables. Returns the row count and page count
    of each of the five relations.
    """
    store = open_seeded_store(spark, data_dir, output, tables.PAGES, tables.HIERARCHY)
    counts = [
        spark.table(str(relation)).agg(
            lit(relation.schema).alias("schema_name"),
            lit(relation.name).alias("relation_name"),
            lit(relation.kind).alias("kind"),
            count("*").alias("row_count"),
            count_distinct(relation.page_column).alias("page_count"),
        )
        for relation in curate.publish_layers(store, settings)
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_vector_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = _LAYERED_SETTINGS,
) -> DataFrame:
    """Publish vectors alongside documents and chunks, run a purge, and report catalog counts.

    The three catalog tables are counted by space twice: after they are ``built``, and after pages
    missing from the crawl are ``purged``. The tables are not republished in between.
    """
    store = open_seeded_store(spark, data_dir, output, tables.PAGES, tables.HIERARCHY)
    marts_schema = settings.layers.schema_of("marts")
    curate.publish_layers(store, settings)
    embed_all(store, settings)
    counts_before_purge = _count_published_by_space(spark, marts_schema, "built")
    purge(store, build_replay_crawl(spark, data_dir, settings), cautious=False)
    return counts_before_purge.union(
        _count_published_by_space(spark, marts_schema, "purged")
    )


def check_curated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the retrieval tables and count the failures per check.

    Returns one row per check in ``RETRIEVAL_CHECKS``, including those that pass.
    """
    table_names = (
        "stored_pages",
        "stored_hierarchy",
        "wiki_chunks",
        "chunk_embeddings",
        "wiki_spaces",
    )
    return run_checks(
        {name: read_table(spark, data_dir, name) for name in table_names},
        RETRIEVAL_CHECKS,
    )


def build_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    drop_existing: bool = False,
) -> DataFrame:
    """Build validated document and chunk tables from the crawl and summarize them by space.

    Schedule this job for full rebuilds. Besides sizes, the summary reports two data quality
    checks: documents with no title and documents whose parent does not exist.
    """
    store = open_seeded_store(spark, data_dir, output, tables.PAGES, tables.HIERARCHY)
    crawl = build_replay_crawl(spark, data_dir, settings)
    return _summarize_by_space(
        store, curate.build_corpus(crawl, store, settings, drop_existing)
    )


def refresh_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally refresh the corpus and its vectors from a crawl; report counts by space.

    Schedule this job once a wiki is too large to re-embed on every crawl. Returns one row per
    space that has chunks, with the number of chunks rebuilt and embedded. Changed tables are
    written once; unchanged tables are not rewritten.
    """
    table_names = (tables.PAGES, tables.HIERARCHY, tables.CHUNKS, tables.VECTORS)
    store = open_seeded_store(spark, data_dir, output, *table_names)
    if tables.DOCUMENTS not in store:
        store.replace(
            tables.DOCUMENTS, documents.pages_to_documents(store.read(tables.PAGES))
        )
    refresh_result = refresh(
        build_replay_crawl(spark, data_dir, settings), store, settings
    )
    chunks = store.read(tables.CHUNKS).select("chunk_id", "document_id").distinct()
    for name, chunk_ids in refresh_result._asdict().items():
        chunks = chunks.join(chunk_ids.withColumn(name, lit(True)), "chunk_id", "left")
    return (
        with_pages(chunks, store.read(tables.PAGES), "space_key")
        .groupBy("space_key")
        .agg(
            count("*").alias("chunks"),
            count("rebuilt").alias("rebuilt_chunks"),
            count("encoded").alias("encoded_chunks"),
        )
    )


def space_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wiki size by space, by space type and overall, to plan crawling and embedding.

    Spaces that have no type or are no longer configured get the type ``unknown``. All figures are
    exact.
    """
    pages = read_table(spark, data_dir, "stored_pages", spread=True)
    return inventory.space_inventory(pages, read_table(spark, data_dir, "wiki_spaces"))


def approx_chunk_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of encoder input length per space, to help choose a chunk size.

    Lengths are in words and include the title. Count and maximum are exact; quantiles have a rank
    error of at most 0.05%. The row with a null space covers all spaces.
    """
    chunks = read_table(spark, data_dir, "wiki_chunks", spread=True)
    return inventory.chunk_length_quantiles(
        chunks, read_table(spark, data_dir, "stored_pages")
    )


def _count_published_by_space(
    spark: SparkSession, schema: str, moment: str
) -> DataFrame:
    table_names = (tables.DOCUMENTS, tables.CHUNKS, tables.VECTORS)
    published_documents, chunks, vectors = (
        spark.table(relation_name(schema, name)) for name in table_names
    )
    norms = vectors.select("chunk_id", l2_norm(col("embedding")).alias("norm"))
    chunk_stats = norms.groupBy("chunk_id").agg(
        count("*").alias("n"), F.sum("norm").alias("norms")
    )
    document_stats = (
        chunks.join(chunk_stats, "chunk_id", "left")
        .groupBy("document_id")
        .agg(
            count("*").alias("chunks"),
            F.sum("n").alias("n"),
            F.sum("norms").alias("norms"),
        )
    )
    return stage(
        published_documents.join(document_stats, "document_id", "left")
        .groupBy(lit(moment).alias("stage"), "space_key")
        .agg(
            count("*").alias("documents"),
            zeroifnull(F.sum("chunks")).alias("chunks"),
            zeroifnull(F.sum("n")).alias("vectors"),
            (F.sum("norms") / F.sum("n")).alias("mean_norm"),
        )
    )


def _summarize_by_space(store: Store, loaded_page_ids: DataFrame) -> DataFrame:
    stored_documents = store.read(tables.DOCUMENTS)
    parents = stored_documents.select(
        col("document_id").alias("parent_id"), lit(1).alias("parents")
    )
    edge_counts = (
        store.read(tables.HIERARCHY)
        .groupBy(col("page_id").alias("document_id"))
        .count()
    )
    chunk_counts = (
        store.read(tables.CHUNKS)
        .groupBy("document_id")
        .agg(count("*").alias("chunks"), F.sum("word_count").alias("chunk_words"))
    )
    return (
        lookup_join(stored_documents, parents, "parent_id", "left")
        .join(loaded_page_ids, col("id") == col("document_id"), "left")
        .join(edge_counts, "document_id", "left")
        .join(chunk_counts, "document_id", "left")
        .groupBy("space_key")
        .agg(
            count("*").alias("documents"),
            count("id").alias("loaded"),
            F.sum("count").alias("edges"),
            F.sum("word_count").alias("words"),
            F.sum("chunks").alias("chunks"),
            F.sum("chunk_words").alias("chunk_words"),
            count_if(isnull("title")).alias("null_titles"),
            count_if(isnotnull("parent_id") & isnull("parents")).alias(
                "dangling_parents"
            ),
        )
        .fillna(0)
    )
