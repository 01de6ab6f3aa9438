"""Versioned Parquet storage for the tables that jobs write.

Plain Parquet cannot be updated in place, and overwriting a table while reading it loses data.
Every write therefore goes to a new folder, and a numbered JSON manifest under ``_versions`` lists
the folders that make up each table. A failed job leaves the last committed version intact. A store
supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import re
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wikiloom.session import run_concurrently, prepare_session
from wikiloom.sources import catalog
from wikiloom.sources.buckets import BucketSpec
from wikiloom.sources.paths import ManagedFolder, HadoopPath
from wikiloom.sources.scratch import new_scratch_folder

# Retain replaced folders for this many more versions so in-flight readers can finish.
KEPT_VERSIONS = 20

_FOLDER_PATTERN = re.compile(r"[^/]+/\d{12}-[0-9a-f]{32}")


class StoreSnapshot:
    """Read access to one version of a store."""

    def __init__(self, spark: SparkSession, root: HadoopPath, state: dict[str, Any]):
        self.spark = spark
        self.root = root
        self._state = state

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._state["tables"]))

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name)["schema"])

    def buckets(self, name: str) -> BucketSpec | None:
        """Return a table's bucket spec, or ``None`` if it is not bucketed."""
        saved_spec = self._table(name).get("buckets")
        return saved_spec and BucketSpec(**saved_spec)

    def locations(self, name: str) -> list[str]:
        """Return a table's Parquet folders, oldest first."""
        return [str(self.root / folder) for folder in self._table(name)["folders"]]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(*self.locations(name))

    def count(self, name: str) -> int:
        """Return a table's row count, or 0 if the table does not exist."""
        return self.read(name).count() if name in self else 0

    def published_in(self, name: str) -> str | None:
        """Return the catalog schema that a table was last published to, if any."""
        return self.progress(f"published.{name}")

    def progress(self, job: str, default: Any = None) -> Any:
        """Return the last checkpoint ``job`` saved with ``StoreTransaction.save_progress``."""
        return self._state["progress"].get(job, default)

    def _table(self, name: str) -> dict[str, Any]:
        if name not in self:
            raise LookupError(f"the store at {self.root} has no table {name!r}")
        return self._state["tables"][name]


class Store(StoreSnapshot):
    """Named Parquet tables under ``root``, which defaults to a scratch folder deleted on exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        folder = (
            HadoopPath(spark, str(root)) if root else new_scratch_folder(spark, "store")
        )
        super().__init__(
            prepare_session(spark), folder, {"version": 0, "tables": {}, "progress": {}}
        )
        self._versions = folder / "_versions"
        manifests = [name for name in self._versions.names() if name.endswith(".json")]
        if manifests:
            self._state = json.loads((self._versions / manifests[-1]).read_bytes())
        self._own_folders: dict[str, ManagedFolder] = {}
        self._replaced: deque[list[ManagedFolder]] = deque()

    @contextmanager
    def update(self) -> Iterator[StoreTransaction]:
        """Open a transaction that commits atomically on exit, or rolls back if the block raises.

        After the commit, catalog locations are updated for any published tables that changed.
        """
        txn = StoreTransaction(self.spark, self.root, copy.deepcopy(self._state))
        try:
            yield txn
        except Exception:
            for folder in txn.new_folders.values():
                folder.remove()
            raise
        state = txn._state | {"version": self._state["version"] + 1}
        (self._versions / f"{state['version']:012d}.json").write_bytes(
            json.dumps(state).encode()
        )
        previous_tables, self._state = self._state["tables"], state
        self._own_folders |= txn.new_folders
        for name, table in state["tables"].items():
            if table != previous_tables.get(name) and self.published_in(name):
                self._point_catalog_at(name, self.published_in(name))
        self._remove_replaced_folders()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and return the written data."""
        with self.update() as txn:
            return txn.replace(name, df)

    def publish(self, name: str, schema: str) -> None:
        """Register a table in the catalog as ``schema.name`` and sync it after every change."""
        self._point_catalog_at(name, schema)
        if self.published_in(name) != schema:
            with self.update() as txn:
                txn.save_progress(f"published.{name}", schema)

    def unused_folders(self) -> list[str]:
        """List folders left by earlier versions. They still contain purged rows until deleted."""
        table_names = (
            name for name in self.root.names() if not name.startswith(("_", "."))
        )
        all_folders = {
            f"{name}/{folder}"
            for name in table_names
            for folder in (self.root / name).names()
        }
        unused = (
            folder
            for folder in all_folders - self._in_use()
            if _FOLDER_PATTERN.fullmatch(folder)
        )
        return sorted(str(self.root / folder) for folder in unused)

    def _point_catalog_at(self, name: str, schema: str) -> None:
        location, *extra_locations = self.locations(name)
        if extra_locations:
            raise ValueError(
                f"{name} lies in several folders; replace it by its own rows first"
            )
        catalog.create_schema(self.spark, schema, str(self.root / "_schemas" / schema))
        relation = catalog.relation_name(schema, name)
        catalog.publish_table(self.spark, relation, location, self.schema(name))

    def _in_use(self) -> set[str]:
        return {
            folder
            for table in self._state["tables"].values()
            for folder in table["folders"]
        }

    def _remove_replaced_folders(self) -> None:
        unused = self._own_folders.keys() - self._in_use()
        self._replaced.append([self._own_folders.pop(folder) for folder in unused])
        while len(self._replaced) > KEPT_VERSIONS:
            for folder in self._replaced.popleft():
                folder.remove()


class StoreTransaction(StoreSnapshot):
    """Pending changes to a store. Reads within the transaction see its uncommitted writes."""

    def __init__(self, spark: SparkSession, root: HadoopPath, state: dict[str, Any]):
        super().__init__(spark, root, state)
        self.new_folders: dict[str, ManagedFolder] = {}

    def attach(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as a table. Files are immutable, so no copy is needed."""
        self._set(name, schema, [str(HadoopPath(self.spark, path))])

    def replace(
        self,
        name: str,
        df: DataFrame,
        schema: StructType | None = None,
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Create or replace a table, using ``schema`` if given, and return the written data."""
        self._set(
            name, schema or df.schema.toNullable(), [self._write(name, df, buckets)]
        )
        self._table(name)["buckets"] = buckets and asdict(buckets)
        return self.read(name)

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Create or replace several tables concurrently. They must not depend on each other."""
        run_concurrently(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` as a new folder, creating the table if needed. The schemas must match."""
        schema = df.schema.toNullable()
        existing_folders = []
        if self.published_in(name):
            raise ValueError(
                f"{name} is published, and a catalog table has only one folder"
            )
        if name in self:
            if schema.simpleString() != self.schema(name).simpleString():
                raise ValueError(
                    f"{name} has other columns than {schema.simpleString()}"
                )
            existing_folders = self._table(name)["folders"]
        self._set(name, schema, [*existing_folders, self._write(name, df)])

    def drop(self, name: str) -> None:
        """Remove a table from the manifest, if it exists."""
        self._state["tables"].pop(name, None)

    def save_progress(self, job: str, value: Any) -> None:
        """Save a JSON-serializable checkpoint for ``job``, committed with the table changes."""
        self._state["progress"][job] = value

    def _write(
        self, name: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> str:
        folder = (self.root / name).new_folder(f"{self._state['version'] + 1:012d}")
        relative_path = str(folder).removeprefix(f"{self.root}/")
        self.new_folders[relative_path] = folder
        if buckets:
            buckets.write(df, str(folder))
        else:
            df.write.parquet(str(folder))
        return relative_path

    def _set(self, name: str, schema: StructType, folders: list[str]) -> None:
        self._state["tables"][name] = {"schema": schema.jsonValue(), "folders": folders}
