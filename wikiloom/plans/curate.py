"""Curated layers built on the raw tables, and their data quality checks."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from wikiloom.operators.checks import not_null, relationships, run_checks, unique
from wikiloom.operators.documents import (
    DOCUMENT_COLUMNS,
    pages_to_documents,
    chunk_documents,
    kept_chunks,
    rechunk,
)
from wikiloom.plans import tables
from wikiloom.plans.ingest import Crawl, ingest
from wikiloom.plans.merging import refresh_derived_table
from wikiloom.plans.page_index import record_chunking, has_chunking_changed
from wikiloom.session import run_concurrently
from wikiloom.settings import DEFAULT_SETTINGS, Settings
from wikiloom.sources import catalog
from wikiloom.sources.store import Store

CURATED_CHECKS = (
    not_null(f"{tables.DOCUMENTS}.document_id"),
    unique(f"{tables.DOCUMENTS}.document_id"),
    not_null(f"{tables.DOCUMENTS}.title"),
    relationships(f"{tables.DOCUMENTS}.parent_id", f"{tables.DOCUMENTS}.document_id"),
    unique(f"{tables.CHUNKS}.chunk_id"),
    not_null(f"{tables.CHUNKS}.chunk_text"),
    relationships(f"{tables.CHUNKS}.document_id", f"{tables.DOCUMENTS}.document_id"),
)


class Relation(NamedTuple):
    """A published view or table and its page ID column."""

    schema: str
    name: str
    kind: str
    page_column: str

    def __str__(self) -> str:
        return catalog.relation_name(self.schema, self.name)


def publish_layers(
    store: Store, settings: Settings = DEFAULT_SETTINGS
) -> list[Relation]:
    """Publish the staging and intermediate views, then write and publish documents and chunks.

    The raw tables are registered in the default schema as sources for the views. Once a table is
    published, any job that changes it also keeps the catalog up to date.
    """
    spark, layers = store.spark, settings.layers
    staging, intermediate, marts = map(
        layers.schema_of, ("staging", "intermediate", "marts")
    )
    for schema in {staging, intermediate}:
        catalog.create_schema(spark, schema, str(store.root / "_schemas" / schema))

    stg_pages = Relation(staging, "stg_pages", "view", "id")
    stg_hierarchy = Relation(staging, "stg_hierarchy", "view", "page_id")
    for table, view in ((tables.PAGES, stg_pages), (tables.HIERARCHY, stg_hierarchy)):
        source = catalog.relation_name(layers.default, table)
        store.publish(table, layers.default)
        catalog.publish_view(spark, str(view), f"SELECT * FROM {source}")

    int_documents = Relation(intermediate, "int_documents", "view", "document_id")
    view_sql = f"SELECT {', '.join(DOCUMENT_COLUMNS)} FROM {stg_pages}"
    catalog.publish_view(spark, str(int_documents), view_sql)

    with store.update() as update:
        documents = update.replace(
            tables.DOCUMENTS, pages_to_documents(store.read(tables.PAGES))
        )
        chunks = chunk_documents(documents, settings.chunking)
        update.replace(
            tables.CHUNKS, chunks.withColumn("built_at", current_timestamp())
        )
        record_chunking(update, settings.chunking)
    mart_tables = [
        Relation(marts, name, "table", "document_id")
        for name in (tables.DOCUMENTS, tables.CHUNKS)
    ]
    for mart in mart_tables:
        store.publish(mart.name, marts)
    return [stg_pages, stg_hierarchy, int_documents, *mart_tables]


def check_layers(store: Store) -> DataFrame:
    """Run quality checks on documents and chunks and save the results. Failing rows are kept."""
    curated = {name: store.read(name) for name in (tables.DOCUMENTS, tables.CHUNKS)}
    return store.replace(tables.CHECK_RESULTS, run_checks(curated, CURATED_CHECKS))


def build_corpus(
    crawl: Crawl,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    drop_existing: bool = False,
) -> DataFrame:
    """Ingest, publish and run checks, stopping at the first error. Return the loaded page IDs."""
    loaded_ids = ingest(crawl, store, drop_existing).page_ids
    publish_layers(store, settings)
    check_layers(store)
    return loaded_ids


def refresh_chunks(store: Store, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rechunk only new and edited pages, record removed chunk IDs, and return the chunk table.

    The document table, if it exists, is updated in the same transaction. If the chunking settings
    have changed, every page is rechunked.
    """
    documents = pages_to_documents(store.read(tables.PAGES))
    previous_documents = (
        store.read(tables.DOCUMENTS) if tables.DOCUMENTS in store else None
    )
    chunking_changed = has_chunking_changed(store, settings.chunking)
    result = rechunk(
        documents,
        store.read(tables.CHUNKS),
        settings.chunking,
        previous_documents,
        chunking_changed,
    )
    retained_ids = result.kept_document_ids
    output_tables = {tables.REMOVED_CHUNKS: result.removed_ids}
    if previous_documents is not None:
        output_tables[tables.DOCUMENTS] = documents
    with store.update() as update:
        run_concurrently(
            store.spark,
            lambda: refresh_derived_table(
                update, tables.CHUNKS, result.rebuilt, retained_ids, kept_chunks
            ),
            lambda: update.replace_all(output_tables),
        )
        record_chunking(update, settings.chunking)
    return store.read(tables.CHUNKS)
