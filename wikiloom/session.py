"""Spark session setup and concurrent execution of independent actions."""

import contextvars
import io
import weakref
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from wikiloom.sources.scratch import get_application_folder

# Configuration the library expects in every session. Values set by the user are not overridden.
_REQUIRED_SPARK_CONF = {
    # Split a skewed join key across tasks even when that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap Arrow batches; long texts can otherwise use hundreds of megabytes of off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Use bucketed scans even when a merge has no join, so that buckets are not split.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Reuse the sort order of single-file buckets, so that a merge does not re-sort before joining.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Allow duplicate keys in JSON objects; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs that loop over loads or batches reuse more plans than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_MAX_CONCURRENT_ACTIONS = 16

_prepared_sessions: weakref.WeakSet = weakref.WeakSet()
_apps_with_package: set[str] = set()


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Build a session configured for the library. ``master`` defaults to ``spark-submit``'s."""
    builder = SparkSession.builder.appName("wikiloom")
    if master:
        builder = builder.master(master)
    return prepare_session(
        builder.config(map=_DEFAULT_SPARK_CONF | (config or {})).getOrCreate()
    )


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure an existing session for the library. Repeated calls are no-ops."""
    if spark not in _prepared_sessions:
        for key, value in _REQUIRED_SPARK_CONF.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        _send_package_to_executors(spark)
        _prepared_sessions.add(spark)
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Exceptions are raised only after all actions have finished, so no writes are left in progress.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]


def _send_package_to_executors(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.applicationId in _apps_with_package:
        return
    package_dir = Path(__file__).parent
    # A package imported from an archive was already distributed to executors via --py-files.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = get_application_folder(spark) / f"{package_dir.name}-modules.zip"
        zip_path.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(str(zip_path))
    _apps_with_package.add(sc.applicationId)
