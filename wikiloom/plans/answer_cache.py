"""Persistent cache of generated answers, so a model is called only once per distinct prompt.

Entries are keyed by model name and the SHA-256 of the prompt. Changing the question, context or
model changes the key, so entries never go stale and need no invalidation.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    lit,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from wikiloom.models.generators import Generator
from wikiloom.operators.contexts import with_answer
from wikiloom.operators.relational import (
    first_per_key,
    lookup_join,
    repartition_across_cores,
)
from wikiloom.plans import tables
from wikiloom.plans.merging import read_bucketed_columns
from wikiloom.sources.scratch import stage, stage_and_count
from wikiloom.sources.store import Store, StoreSnapshot

logger = logging.getLogger(__name__)

_CACHE_SCHEMA = (
    "model string, prompt_digest binary, answer string, generated_at timestamp"
)


def with_cached_answer(
    store: Store,
    prompts: DataFrame,
    generator: Generator,
    key: str = "question_id",
    prompts_per_commit: int = 1_000_000,
) -> DataFrame:
    """Add an ``answer`` for each ``prompt``, calling the model only on cache misses.

    ``origin`` is ``cached`` if the answer came from an earlier run. Otherwise it is ``generated``
    for the lowest ``key`` with that prompt and ``shared`` for the rest. New answers are committed
    in batches of about ``prompts_per_commit``, so a failed run loses at most one batch.
    """
    hashed_prompts = stage(
        prompts.withColumn("prompt_digest", unhex(sha2("prompt", 256)))
    )
    unique_digests = hashed_prompts.groupBy("prompt_digest").agg(
        F.min(key).alias("generated_for")
    )
    cache_misses = unique_digests.join(
        _read_cached_answers(store, generator), "prompt_digest", "left_anti"
    )
    staged_misses, miss_count = stage_and_count(cache_misses)
    logger.info("%d prompts are new to %s", miss_count, generator.name)
    num_batches = -(-miss_count // prompts_per_commit)
    for batch_id in range(num_batches):
        batch_keys = staged_misses.filter(
            pmod(xxhash64("prompt_digest"), lit(num_batches)) == batch_id
        )
        batch = hashed_prompts.join(
            batch_keys.toDF("prompt_digest", key), ["prompt_digest", key], "left_semi"
        )
        _generate_and_cache(store, batch.select("prompt_digest", "prompt"), generator)
    origin = (
        when(isnull("generated_for"), "cached")
        .when(col("generated_for") == col(key), "generated")
        .otherwise("shared")
    )
    answers = _read_cached_answers(store, generator).join(
        staged_misses, "prompt_digest", "left"
    )
    answered = lookup_join(hashed_prompts, answers, "prompt_digest", "left")
    return answered.select(*prompts.columns, "answer", origin.alias("origin"))


def expire_entries(store: Store, generated_before: datetime) -> None:
    """Evict old entries, which may quote purged pages, and compact the cache into one directory."""
    entries = read_bucketed_columns(store, tables.ANSWER_CACHE, _CACHE_SCHEMA)
    store.replace(
        tables.ANSWER_CACHE, entries.filter(col("generated_at") >= generated_before)
    )


def _read_cached_answers(store: StoreSnapshot, generator: Generator) -> DataFrame:
    entries = read_bucketed_columns(store, tables.ANSWER_CACHE, _CACHE_SCHEMA)
    return entries.filter(col("model") == generator.name).select(
        "prompt_digest", "answer"
    )


def _generate_and_cache(store: Store, prompts: DataFrame, generator: Generator) -> None:
    repartitioned = repartition_across_cores(prompts, "prompt_digest")
    answered = with_answer(
        first_per_key(repartitioned, ["prompt_digest"], [lit(0)]), generator
    )
    entries = answered.select(
        lit(generator.name).alias("model"),
        "prompt_digest",
        "answer",
        current_timestamp().alias("generated_at"),
    )
    with store.update() as update:
        update.append(tables.ANSWER_CACHE, entries)
