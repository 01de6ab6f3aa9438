"""Shared helpers that build query inputs from the input directory."""

from pyspark.sql import DataFrame, SparkSession

from wikiloom.operators.embeddings import get_searchable_vectors
from wikiloom.operators.pages import EDGE_KEY
from wikiloom.plans import tables
from wikiloom.plans.ingest import Crawl
from wikiloom.plans.merging import rewrite_bucketed
from wikiloom.settings import Settings
from wikiloom.sources import schemas
from wikiloom.sources.inputs import read_table, table_path
from wikiloom.sources.store import Store
from wikiloom.sources.wiki import SavedResponses

# Maps each store table to the input table that holds its state from earlier runs.
_SEED_TABLES = {
    tables.PAGES: "stored_pages",
    tables.HIERARCHY: "stored_hierarchy",
    tables.CHUNKS: "wiki_chunks",
    tables.VECTORS: "chunk_embeddings",
}
_MERGE_KEYS = {tables.PAGES: ("id",), tables.HIERARCHY: EDGE_KEY}


def open_seeded_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    *table_names: str,
    copy: bool = False
) -> Store:
    """Open the store at ``output``, seeding any missing named tables from the input directory.

    The store references the input files and never modifies them. With ``copy``, it writes its own
    files, bucketed by merge key.
    """
    store = Store(spark, output)
    with store.update() as update:
        for name, source in (
            (name, _SEED_TABLES[name]) for name in table_names if name not in store
        ):
            update.attach(
                name, table_path(data_dir, source), schemas.INPUT_SCHEMAS[source]
            )
            if copy:
                rewrite_bucketed(update, name, _MERGE_KEYS[name])
    return store


def build_replay_server(spark: SparkSession, data_dir: str) -> SavedResponses:
    return SavedResponses(read_table(spark, data_dir, "api_responses", spread=True))


def build_replay_crawl(spark: SparkSession, data_dir: str, settings: Settings) -> Crawl:
    """Build a crawl of the configured spaces that replays saved API responses."""
    spaces = read_table(spark, data_dir, "wiki_spaces")
    return Crawl(settings.source, build_replay_server(spark, data_dir), spaces)


def read_stored_corpus(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the searchable vector for each chunk."""
    vectors = read_table(spark, data_dir, "chunk_embeddings")
    return get_searchable_vectors(vectors, settings.models.dimension)
