"""Score questions against a corpus without materializing the cross join.

Exact search must compare each question with every chunk it could match. Spark splits that work into
tiles of bounded size. Within a tile, a kernel scores all pairs as a matrix and returns only a
partial result, such as the top k per question. Each task merges its partial results incrementally,
and Spark merges the results across tasks.

If the questions fit in one tile, they are broadcast and the corpus is scanned without a shuffle.
Otherwise, both sides are hashed into blocks and shuffled so each pair of blocks lands in one task.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wikiloom.operators.relational import lookup_join
from wikiloom.sources.scratch import stage

# Session config key that limits the size of each side of a tile, and therefore of the broadcast.
TILE_BYTES_SETTING = "spark.wikiloom.tileBytes"
_DEFAULT_TILE_BYTES = 32 * 1024 * 1024
# Limits on the corpus rows per kernel call and on the scores a kernel holds in memory at once.
_KERNEL_ROWS = 10_000
_SCORES_PER_BLOCK = 500_000
# Scores are compared at nine decimal places so that floating-point noise cannot break a tie.
SCORE_SCALE = 1e9

# Takes non-empty question and corpus tables and returns the columns of a partial result.
Kernel = Callable[[pa.Table, pa.Table], dict[str, Any]]
# Reduces several concatenated partial results to one.
Merge = Callable[[pa.Table], pa.Table]
_TileScorer = Callable[[Iterable[tuple[pa.Table, pa.Table]]], pa.Table]


class ScoreBlock(NamedTuple):
    """A question batch's ``scores`` against its top-k candidate corpus ``rows`` (ascending)."""

    rows: np.ndarray
    scores: np.ndarray


def score_in_tiles(
    questions: DataFrame,
    corpus: DataFrame,
    kernel: Kernel,
    merge: Merge,
    schema: StructType,
    question_row_bytes: int,
    corpus_row_bytes: int,
    whole_tiles: bool = False,
) -> DataFrame:
    """Return the partial results of ``kernel`` over tiles covering each question-chunk pair once.

    Rows with the same ``question_id`` stay together, and ``chunk_id`` identifies corpus rows. If
    both sides have a ``scope`` column, which must be non-null, only rows in the same scope are
    compared. Large question sets are read more than once, so stage them first if they come from a
    model. Set ``whole_tiles`` to pass unsliced tiles to a kernel that does its own batching.
    """
    spark = corpus.sparkSession
    tile_bytes = int(spark.conf.get(TILE_BYTES_SETTING, str(_DEFAULT_TILE_BYTES)))
    question_rows = max(tile_bytes // question_row_bytes, 1)
    corpus_rows = max(tile_bytes // corpus_row_bytes, 1)
    kernel_rows = corpus_rows if whole_tiles else _KERNEL_ROWS
    if "scope" not in questions.columns:
        questions, corpus = (
            side.withColumn("scope", lit(0)) for side in (questions, corpus)
        )
    arrow_schema = to_arrow_schema(schema)

    def score_tile(batch_pairs: Iterable[tuple[pa.Table, pa.Table]]) -> pa.Table:
        partials, buffered_rows, merged_rows = [], 0, 0
        for question_batch, candidates in batch_pairs:
            for start in range(
                0, candidates.num_rows if question_batch.num_rows else 0, kernel_rows
            ):
                result = kernel(question_batch, candidates.slice(start, kernel_rows))
                partials.append(pa.table(result, arrow_schema))
                buffered_rows += partials[-1].num_rows
                # Merging whenever the row count doubles bounds memory at a constant cost per row.
                if len(partials) > 1 and buffered_rows > 2 * merged_rows:
                    partials = [merge(pa.concat_tables(partials))]
                    buffered_rows = merged_rows = partials[0].num_rows
        combined = pa.concat_tables(partials or [arrow_schema.empty_table()])
        return merge(combined) if len(partials) > 1 else combined

    # Collect one row more than a tile holds to detect whether all the questions fit.
    if _measure_text_bytes(questions) <= tile_bytes:
        collected = questions.limit(question_rows + 1).toArrow()
        if collected.num_rows <= question_rows and collected.nbytes <= tile_bytes:
            return _scan_with_broadcast(collected, corpus, score_tile, schema)
    return _shuffle_into_tiles(
        questions, corpus, score_tile, schema, question_rows, corpus_rows
    )


def hit_sort_order(tie_breaker: str = "chunk_id") -> list[Column]:
    """Return the sort order for hits: ``score`` descending at nine decimal places, then id."""
    return [quantize_score_column(col("score")).desc(), asc(tie_breaker)]


def quantize_score_column(score: Column) -> Column:
    """Quantize a score column to the integers used for comparison."""
    return floor(score * SCORE_SCALE + 0.5)


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Quantize scores to the same integers that ``hit_sort_order`` compares."""
    scaled = scores * SCORE_SCALE
    scaled += 0.5
    return np.floor(scaled, out=scaled).astype(np.int64)


def iter_row_blocks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Split the rows of a score matrix into blocks that fit in the CPU cache."""
    block_rows = max(_SCORES_PER_BLOCK // num_columns, 1)
    return (
        slice(start, min(start + block_rows, num_rows))
        for start in range(0, num_rows, block_rows)
    )


def select_top_k_hits(
    question_ids: pa.Array | pa.ChunkedArray,
    corpus: pa.Table,
    score_blocks: Iterator[ScoreBlock],
    k: int,
    group_starts: np.ndarray | None = None,
) -> dict[str, Any]:
    """Return each question's top ``k`` corpus rows by ``hit_sort_order``, with their scores.

    For use in kernels. ``score_blocks`` must cover the questions in order. If ``group_starts`` gives
    the start offsets of contiguous groups of corpus rows, only each group's best row is eligible.
    """
    corpus_size = corpus.num_rows
    rows_by_id_desc = (
        pc.sort_indices(corpus, [("chunk_id", "descending")]).to_numpy().astype(int)
    )
    tie_breakers = np.argsort(rows_by_id_desc)
    top_rows, top_scores = [], []
    for rows, scores in score_blocks:
        # Pack score and id into one integer sort key so that many ties add no extra cost.
        keys = quantize_scores(scores)
        keys *= corpus_size
        keys += tie_breakers[rows]
        if group_starts is not None:
            groups = np.searchsorted(group_starts, rows, side="right")
            keys = np.maximum.reduceat(keys, find_run_starts(groups), axis=1)
        if keys.shape[1] > k:
            keys.partition(-k, axis=1)
        top_rows.append(rows_by_id_desc[keys[:, -k:] % corpus_size])
        top_scores.append(
            np.take_along_axis(scores, np.searchsorted(rows, top_rows[-1]), axis=1)
        )
    hit_indices = np.concatenate(top_rows)
    hits = corpus.take(hit_indices.ravel())
    return dict(zip(hits.column_names, hits.columns, strict=True)) | {
        "question_id": question_ids.take(
            np.arange(len(hit_indices)).repeat(hit_indices.shape[1])
        ),
        "score": np.concatenate(top_scores).ravel(),
    }


def keep_best(hits: pa.Table, k: int, one_per: str | None = None) -> pa.Table:
    """Merge partial results into each question's top ``k`` hits, deduplicated by ``one_per``."""
    keys = hits.select(["question_id", "chunk_id"])
    keys = keys.add_column(1, "worse", [-quantize_scores(hits["score"].to_numpy())])
    hits = hits.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
    if one_per:
        indexed = hits.select(["question_id", one_per]).append_column(
            "row", [np.arange(len(hits))]
        )
        first_rows = indexed.group_by(["question_id", one_per]).aggregate(
            [("row", "min")]
        )
        hits = hits.take(np.sort(first_rows["row_min"]))
    hits, starts = sort_into_runs(hits, "question_id")
    ranks = np.arange(len(hits)) - np.repeat(starts, np.diff(starts, append=len(hits)))
    return hits.filter(ranks < k)


def make_merge_aggregator(*keys: str, **aggregations: str) -> Merge:
    """Build a merge function that groups by ``keys`` and applies each column's named aggregate."""

    def merge(partials: pa.Table) -> pa.Table:
        merged = partials.group_by(keys).aggregate(list(aggregations.items()))
        return merged.rename_columns([*keys, *aggregations])

    return merge


def sort_into_runs(table: pa.Table, column: str) -> tuple[pa.Table, np.ndarray]:
    """Return ``table`` sorted into runs of equal ``column`` values, and each run's start offset."""
    codes = table[column].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    return table.take(order), find_run_starts(codes[order])


def find_run_starts(codes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``codes``, which must be non-negative."""
    return np.flatnonzero(np.diff(codes, prepend=-1))


def _scan_with_broadcast(
    questions: pa.Table, corpus: DataFrame, score_tile: _TileScorer, schema: StructType
) -> DataFrame:
    broadcast_questions = corpus.sparkSession.sparkContext.broadcast(questions)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        questions_by_scope = _split_by_scope(broadcast_questions.value)
        groups = (
            group
            for batch in batches
            for group in _split_by_scope(pa.table(batch)).items()
        )
        batch_pairs = (
            (questions_by_scope[scope], candidates)
            for scope, candidates in groups
            if scope in questions_by_scope
        )
        yield from score_tile(batch_pairs).to_batches()

    return corpus.mapInArrow(score_partition, schema)


def _shuffle_into_tiles(
    questions: DataFrame,
    corpus: DataFrame,
    score_tile: _TileScorer,
    schema: StructType,
    question_rows: int,
    corpus_rows: int,
) -> DataFrame:
    """Shuffle both sides into tiles and score them, splitting skewed scopes across many tiles."""
    block_counts = stage(
        _count_blocks_per_scope(questions, question_rows, "question_blocks").join(
            _count_blocks_per_scope(corpus, corpus_rows, "corpus_blocks"), "scope"
        )
    )
    # Tiles are compute-heavy for their byte size, so they must not be coalesced into few partitions.
    num_tiles = (
        block_counts.agg(F.sum(col("question_blocks") * col("corpus_blocks"))).first()[
            0
        ]
        or 1
    )
    num_partitions = min(
        num_tiles,
        max(4 * corpus.sparkSession.sparkContext.defaultParallelism, num_tiles // 64),
    )
    tile_keys = ("scope", "question_block", "corpus_block")

    def group_by_tile(
        side: DataFrame, key: str, block_col: str, other_block_col: str
    ) -> GroupedData:
        """Hash each row into a block on its side and replicate it for every block on the other."""
        return (
            lookup_join(side, block_counts, "scope")
            .withColumn(block_col, pmod(xxhash64(key), f"{block_col}s"))
            .withColumn(
                other_block_col,
                explode(sequence(lit(0), col(f"{other_block_col}s") - 1)),
            )
            .drop("question_blocks", "corpus_blocks")
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    def score_cogroup(question_batch: pa.Table, candidates: pa.Table) -> pa.Table:
        return score_tile([(question_batch, candidates)])

    question_side = group_by_tile(
        questions, "question_id", "question_block", "corpus_block"
    )
    corpus_side = group_by_tile(corpus, "chunk_id", "corpus_block", "question_block")
    return question_side.cogroup(corpus_side).applyInArrow(score_cogroup, schema)


def _measure_text_bytes(df: DataFrame) -> int:
    """Return the total byte size of the string columns, which the row count does not bound."""
    lengths = [
        F.sum(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    return sum(length or 0 for length in df.agg(*lengths).first()) if lengths else 0


def _count_blocks_per_scope(side: DataFrame, block_rows: int, name: str) -> DataFrame:
    return side.groupBy("scope").agg(ceil(count("*") / block_rows).alias(name))


def _split_by_scope(table: pa.Table) -> dict[Any, pa.Table]:
    table, starts = sort_into_runs(table, "scope")
    lengths = np.diff(starts, append=table.num_rows)
    scopes = table["scope"].take(starts).to_pylist()
    return dict(zip(scopes, map(table.slice, starts, lengths), strict=True))
