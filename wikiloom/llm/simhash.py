"""Near-duplicate document detection using SimHash fingerprints and Gray-order indexes.

Fingerprints are deduplicated first, so a million copies cost no more than one. The distinct
fingerprints are assigned to shards of bounded size, such that every close pair shares at least one
shard. Each shard is searched with a ``GrayIndex`` and returns a spanning forest instead of all pairs.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    getbit,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
)

from wikiloom.llm.arrays import Texts, apply_text_udf
from wikiloom.llm.components import connected_components
from wikiloom.llm.gray_index import GrayIndex
from wikiloom.llm.rows import row_key
from wikiloom.operators.relational import lookup_join
from wikiloom.sources.scratch import stage, stage_and_count

HASH_SEED = 42
_HASH_BATCH_SIZE = 1 << 16
_MIN_SHARD_BITS = 8
_SHARD_KEYS = ["mask", "pattern"]


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate detection settings. Shard sizes affect performance only, not the result."""

    shingle_words: int = 3
    max_distance: int = 2
    usual_shard_size: int = 1024
    max_shard_size: int = 16384

    def __post_init__(self):
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words must be positive and max_distance not negative"
            )
        if self.max_shard_size < 2**self.max_distance:
            raise ValueError("max_shard_size must be at least 2 ** max_distance")


def compute_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count every time.
    A text with too few words is a single shingle; a null or blank text has fingerprint zero.
    """

    def fingerprint_batch(texts: Texts) -> pa.Array:
        contents = texts.strings.cast(pa.large_binary()).to_pylist()
        bits = [
            _majority_bits(content.lower().split(), shingle_words)
            for content in contents
        ]
        return pa.array(np.packbits(bits).view(np.int64))

    return apply_text_udf(fingerprint_batch, "long", text)


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all
    of its ids are null. Null and blank texts are grouped like any other identical texts.

    Duplicate rows are preserved, texts are never truncated, and other columns are ignored. Empty
    input produces empty output.
    """
    hashed_df = stage(
        docs.select(
            "doc_id",
            compute_fingerprint("text", settings.shingle_words).alias("fingerprint"),
        )
    )
    groups_df = _with_duplicate_groups(hashed_df, col("doc_id"), settings)
    component_ids_df = groups_df.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    components_df = lookup_join(groups_df, component_ids_df, "root").select(
        "fingerprint", "component_id"
    )
    return lookup_join(hashed_df, components_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the full row with the smallest ``doc_id``.

    Null ids sort last, and ties are broken by a content hash. Rows are staged with a unique row id
    and are not shuffled as long as the ids to drop are small enough to broadcast.
    """
    hashed_df = stage(
        docs.select(
            struct("*").alias("row"),
            row_key(docs).alias("key"),
            compute_fingerprint("text", settings.shingle_words).alias("fingerprint"),
            monotonically_increasing_id().alias("number"),
        )
    )
    sort_key = struct(isnull("row.doc_id"), "row.doc_id", "key", "number")
    groups_df = _with_duplicate_groups(hashed_df, sort_key, settings)
    keep_ids_df = groups_df.groupBy("root").agg(
        F.min("first")["number"].alias("number")
    )
    drop_ids_df = stage(
        hashed_df.select("number").join(keep_ids_df, "number", "left_anti")
    )
    return hashed_df.join(drop_ids_df, "number", "left_anti").select("row.*")


def find_spanning_edges(
    fingerprints_df: DataFrame, num_fingerprints: int, settings: SimHashConfig
) -> DataFrame:
    """Return ``(high, low)`` edges with the same connected components as all close pairs.

    The input must hold ``num_fingerprints`` distinct fingerprints. A shard contains those that have
    the same ``pattern`` under a ``mask``. By the pigeonhole principle, a close pair matches under at
    least one of any ``max_distance + 1`` disjoint masks. This is used to build the initial shards
    and to recursively split each oversized shard on the bits that still vary within it.
    """
    num_masks = settings.max_distance + 1
    required_bits = math.ceil(
        math.log2(max(num_fingerprints / settings.usual_shard_size, 1))
    )
    bits_per_mask = min(max(required_bits, _MIN_SHARD_BITS), 64 // num_masks)
    leading_bits = lit(-1 << (64 - bits_per_mask * num_masks)).cast("long")
    sharded_df = _assign_shards(
        fingerprints_df, _disjoint_masks(lit(0).cast("long"), leading_bits, num_masks)
    )
    finalized_dfs = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized_df, num_oversized = stage_and_count(
            sharded_df.groupBy(*_SHARD_KEYS)
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter(col("size") > settings.max_shard_size)
            .select(
                *_SHARD_KEYS,
                _disjoint_masks(col("mask"), col("varying"), num_masks).alias("finer")
            )
        )
        if not num_oversized:
            break
        finalized_dfs.append(sharded_df.join(oversized_df, _SHARD_KEYS, "left_anti"))
        sharded_df = stage(
            _assign_shards(
                lookup_join(sharded_df, oversized_df, _SHARD_KEYS), col("finer")
            ).distinct()
        )
    shards = reduce(DataFrame.unionByName, finalized_dfs, sharded_df).groupBy(
        *_SHARD_KEYS
    )

    def build_spanning_forest(shard: pa.Table) -> pa.Table:
        values = np.unique(shard["fingerprint"].to_numpy())
        roots = values[GrayIndex(values).groups(settings.max_distance)]
        return pa.table({"high": values, "low": roots}).filter(values != roots)

    return shards.applyInArrow(build_spanning_forest, "high long, low long")


def _with_duplicate_groups(
    hashed_df: DataFrame, sort_key: Column, settings: SimHashConfig
) -> DataFrame:
    """Return each distinct ``fingerprint``, its minimum sort key (``first``) and its group ``root``."""
    distinct_df, num_distinct = stage_and_count(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots_df = connected_components(
        find_spanning_edges(distinct_df.select("fingerprint"), num_distinct, settings)
    )
    joined_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))


def _disjoint_masks(base_mask: Column, bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin over ``num_masks`` copies of ``base_mask``."""
    positions = F.filter(
        sequence(lit(0), lit(63)), lambda position: getbit(bits, position) == 1
    )

    def set_bit(mask: Column, position: Column) -> Column:
        return mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))

    def build_mask(mask_index: Column) -> Column:
        return aggregate(
            F.filter(positions, lambda _, i: i % num_masks == mask_index),
            base_mask,
            set_bit,
        )

    return transform(sequence(lit(0), lit(num_masks - 1)), build_mask)


def _assign_shards(df: DataFrame, masks: Column) -> DataFrame:
    exploded_df = df.select("fingerprint", explode(masks).alias("mask"))
    return exploded_df.withColumn("pattern", col("fingerprint").bitwiseAND(col("mask")))


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return 2 * bit_counts > len(hashes)
