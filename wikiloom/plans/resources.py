"""Load crawled resources into typed tables, inferring schemas so new endpoints need not define one."""

import logging
import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from wikiloom.operators import typed_tables
from wikiloom.operators.typed_tables import ROW_PATH, Shape, make_names_unique
from wikiloom.plans.ingest import Crawl
from wikiloom.session import run_concurrently
from wikiloom.settings import ApiResource, WikiSource
from wikiloom.sources.scratch import scratch_scope, stage
from wikiloom.sources.store import Store, StoreSnapshot
from wikiloom.sources.wiki import WikiServer

logger = logging.getLogger(__name__)

# Together with the row path, this uniquely identifies a row in any typed table.
SPACE_KEY = "_space_key"

# Progress key for the registry that maps each stored table name to its resource and inferred name.
_TYPED_TABLES_KEY = "typed_tables"
_MAX_FOLDER_NAME_LENGTH = 200


def load_resources(
    store: Store,
    source: WikiSource,
    server: WikiServer,
    spaces: DataFrame,
    max_places: int = typed_tables.DEFAULT_MAX_PATHS,
) -> None:
    """Crawl each resource and replace its typed tables with those inferred from its records.

    Tables are stored as ``typed_NAME``, sanitized for use as a folder name. All tables are
    committed atomically, and tables for lists that no longer occur are dropped. A record's path
    consists of its request offset and its position in the response.
    """

    def build_resource_tables(
        resource: ApiResource,
    ) -> list[tuple[str, Shape, DataFrame]]:
        crawled = Crawl(source.at(resource), server, spaces).records(resource)
        path = concat_ws("/", "start_offset", "position").alias(ROW_PATH)
        records = stage(
            crawled.select(col("space_key").alias(SPACE_KEY), path, "record")
        )
        shapes = typed_tables.infer_table_shapes(records, resource.name, max_places)
        return [
            (resource.name, shape, typed_tables.build_typed_rows(records, shape))
            for shape in shapes
        ]

    with scratch_scope(store.spark), store.update() as txn:
        resource_tables = run_concurrently(
            store.spark, *(partial(build_resource_tables, r) for r in source.resources)
        )
        inferred_tables = sorted(
            sum(resource_tables, []), key=lambda table: len(table[1].lists)
        )
        registry = dict(store.progress(_TYPED_TABLES_KEY, {}))
        tables_to_write = {}
        for table, (resource, _) in list(registry.items()):
            if any(resource == crawled.name for crawled in source.resources):
                txn.drop(table)
                del registry[table]
        names = make_names_unique(
            (s.name for _, s, _ in inferred_tables), (n for _, n in registry.values())
        )
        stored_names = make_names_unique(
            (to_folder_name(f"typed_{name}") for name in names), txn, str.lower
        )
        for (resource, shape, rows), name, table in zip(
            inferred_tables, names, stored_names, strict=True
        ):
            logger.info("Writing %s with %d inferred columns", table, len(shape.fields))
            registry[table], tables_to_write[table] = (resource, name), rows
        txn.replace_all(tables_to_write)
        txn.save_progress(_TYPED_TABLES_KEY, registry)


def read_resource_tables(store: StoreSnapshot) -> dict[str, DataFrame]:
    """Return the store's typed tables keyed by inferred name, such as ``pages__ancestors``."""
    return {
        name: store.read(table)
        for table, (_, name) in store.progress(_TYPED_TABLES_KEY, {}).items()
    }


def to_folder_name(name: str) -> str:
    """Sanitize and truncate an inferred table name for use as a portable folder name."""
    return re.sub(r"\W", "_", name, flags=re.ASCII)[:_MAX_FOLDER_NAME_LENGTH]
