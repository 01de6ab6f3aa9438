"""A resumable crawl that runs in waves (request batches) and survives application restarts.

A space's size is unknown up front, so for each unfinished space with n full result pages, a wave
requests the next n + 1 offsets. This quickly parallelizes a large space across all connections.
Completed waves are appended to a store, and the next wave is derived only from stored attempts.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnotnull, lit, max_by, sequence, when
from pyspark.sql.types import StructType

from wikiloom.operators.paging import find_stop_offsets
from wikiloom.sources.inputs import create_local_df
from wikiloom.sources.schemas import RESPONSES_SCHEMA
from wikiloom.sources.scratch import scratch_scope, stage_and_count
from wikiloom.sources.store import Store

logger = logging.getLogger(__name__)

REQUEST_KEYS = ["space_key", "start_offset"]
# Fetch output, one row per attempt. result_count is null unless the response is valid.
ATTEMPTS_SCHEMA = StructType([*RESPONSES_SCHEMA]).add("result_count", "integer")

_ATTEMPTS_TABLE = "attempts"
_ATTEMPT_LOG_SCHEMA = (
    StructType([*ATTEMPTS_SCHEMA]).add("wave", "long").add("run", "long")
)

# Takes a DataFrame of requests and their wave number, and executes the requests.
FetchFn = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class CrawlFrontier:
    """Tracks the progress of one crawl of one endpoint. Requires a dedicated ``store``."""

    store: Store
    page_size: int

    def advance(
        self, spaces_df: DataFrame, fetch: FetchFn, max_waves: int | None = None
    ) -> None:
        """Crawl until every space has finished or failed, or ``max_waves`` waves have run.

        Successful requests are never repeated. A space that failed in an earlier run resumes at
        the failed offset, and one newly added to ``spaces_df`` starts from the beginning.
        """
        first_wave = self.store.progress("waves", 0)
        run = self.store.progress("runs", 0) + 1
        wave = first_wave
        while wave - first_wave != max_waves:
            with scratch_scope(self.store.spark):
                requests_df, request_count = stage_and_count(
                    self._requests(spaces_df, run)
                )
                if not request_count:
                    return
                logger.info("Wave %d of the crawl has %d requests", wave, request_count)
                audit_cols = {"wave": lit(wave), "run": lit(run)}
                with self.store.update() as txn:
                    txn.append(
                        _ATTEMPTS_TABLE,
                        fetch(requests_df, wave)
                        .withColumns(audit_cols)
                        .to(_ATTEMPT_LOG_SCHEMA),
                    )
                    txn.save_progress("waves", wave := wave + 1)
                    txn.save_progress("runs", run)

    def attempts(self) -> DataFrame:
        """Return all attempts from completed waves. ``wave`` is 0-based and ``run`` is 1-based."""
        if _ATTEMPTS_TABLE in self.store:
            return self.store.read(_ATTEMPTS_TABLE)
        return create_local_df(self.store.spark, [], _ATTEMPT_LOG_SCHEMA)

    def outcomes(self) -> DataFrame:
        """Return the latest valid response's ``result_count`` (or null) per request and wave."""
        valid_response_id = when(isnotnull("result_count"), col("response_id"))
        latest_result_count = max_by("result_count", valid_response_id).alias(
            "result_count"
        )
        return (
            self.attempts()
            .groupBy(*REQUEST_KEYS, "wave", "run")
            .agg(latest_result_count)
        )

    def _requests(self, spaces_df: DataFrame, run: int) -> DataFrame:
        processed_df = self.outcomes().filter(
            isnotnull("result_count") | (col("run") == run)
        )
        stop_offsets_df = find_stop_offsets(
            spaces_df.select("space_key"), processed_df, self.page_size
        ).toDF(*REQUEST_KEYS)
        stop_offset = col("start_offset")
        next_offsets = explode(
            sequence(stop_offset, 2 * stop_offset, lit(self.page_size).cast("long"))
        )
        unfinished_df = stop_offsets_df.join(processed_df, REQUEST_KEYS, "left_anti")
        return unfinished_df.withColumn("start_offset", next_offsets).join(
            processed_df, REQUEST_KEYS, "left_anti"
        )
