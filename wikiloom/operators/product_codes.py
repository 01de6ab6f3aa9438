"""Approximate nearest neighbour search with product quantisation (PQ; Jegou et al., 2011).

A normalised vector is encoded as the nearest of 256 coarse centroids, and each subvector of its
residual as one of 256 codewords, using one byte each. A question's approximate score is its cosine
similarity with the decoded vector. Only each question's shortlist is then rescored against the
original vectors.

Codes are indexed by cell, as in the paper's inverted file, and each question probes its nearest
cells. Neighbouring cells are grouped into zones, so that a question is routed to few tasks.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    lit,
    split,
    transform,
)
from pyspark.sql.types import StructType

from wikiloom.functions.vectors import (
    is_usable_vector,
    row_dot_products,
    to_matrix,
    normalize_rows,
)
from wikiloom.operators import tiles
from wikiloom.operators.approximate_search import (
    CellIndex,
    select_probe_cells,
    estimate_probe_count,
)
from wikiloom.operators.relational import (
    sample_deterministically,
    lookup_join,
    top_n_per_key,
)
from wikiloom.settings import AnnConfig, ProductQuantizationConfig
from wikiloom.sources.scratch import stage, stage_and_count

logger = logging.getLogger(__name__)

BYTE_VALUES = 256
_KMEANS_ITERATIONS = 8
_DECODE_BATCH_SIZE = 4096
# Size code zones at several times a question's scan, so most scans touch only one or two zones.
_SCANS_PER_ZONE = 3
# Keep zones of uncompressed vectors somewhat smaller than a tile.
_RESCORE_ZONE_SIZE = 40_000
_NO_HIT_SENTINEL = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Codebook:
    """A PQ codebook. A code decodes to the sum of its codewords, ``entries[byte, value]``.

    For every byte but the first, the codewords are zero outside that byte's subspace.
    """

    entries: np.ndarray

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        num_vectors: int,
        dimension: int,
        settings: ProductQuantizationConfig,
    ) -> "Codebook":
        """Train on about ``settings.training_vectors`` of the ``num_vectors`` corpus vectors."""
        entries = np.zeros((1 + min(settings.parts, dimension), BYTE_VALUES, dimension))
        if num_vectors:
            sample = sample_deterministically(
                corpus, "chunk_id", settings.training_vectors, num_vectors
            )
            residuals = normalize_rows(to_matrix(sample.toArrow()["embedding"]))
            for codewords, subspace in zip(entries, _parts(entries), strict=True):
                codewords[:, subspace] = _fit_k_means(residuals[:, subspace])
                residuals -= codewords[
                    _find_nearest_centres(
                        residuals[:, subspace], codewords[:, subspace]
                    )
                ]
        return cls(entries)

    def encode(self, corpus: DataFrame) -> DataFrame:
        """Add each vector's ``code``, and the code's first byte as its ``cell``."""

        def encode_batch(embeddings: pa.Array) -> pa.Array:
            residuals = normalize_rows(to_matrix(embeddings))
            codes = np.empty((len(residuals), len(self.entries)), np.uint8)
            for byte, subspace in enumerate(_parts(self.entries)):
                codes[:, byte] = _find_nearest_centres(
                    residuals[:, subspace], self.entries[byte][:, subspace]
                )
                residuals -= self.entries[byte, codes[:, byte]]
            arrow_type = pa.binary(codes.shape[1])
            buffers = [None, pa.py_buffer(codes)]
            return pa.Array.from_buffers(arrow_type, len(codes), buffers).cast(
                pa.binary()
            )

        coded = corpus.withColumn(
            "code", arrow_udf(encode_batch, "binary")("embedding")
        )
        return coded.withColumn(
            "cell", expr("int(conv(hex(substring(code, 1, 1)), 16, 10))")
        )

    @property
    def coarse_centres(self) -> np.ndarray:
        """The normalised coarse centroids, indexed by a code's first byte."""
        return normalize_rows(self.entries[0])

    def directions(self, codes: np.ndarray) -> np.ndarray:
        """Decode each code into a unit vector."""
        subspaces = enumerate(_parts(self.entries)[1:], 1)
        codewords = [
            self.entries[byte][:, subspace].take(codes[:, byte], 0)
            for byte, subspace in subspaces
        ]
        return normalize_rows(self.entries[0, codes[:, 0]] + np.hstack(codewords))


@dataclass(frozen=True)
class PQIndex(CellIndex):
    """An index whose ``vectors`` have a ``code`` column and are stored sorted by ``cell``."""

    codebook: Codebook


def search_pq_index(
    questions: DataFrame,
    index: PQIndex,
    k: int,
    shortlist: int,
    least_scanned: int = ProductQuantizationConfig.least_scanned,
    recall: float = ProductQuantizationConfig.recall,
) -> DataFrame:
    """Return each question's top ``k`` hits by exact score, from its top ``shortlist`` codes.

    Each question probes its nearest cells until they cover ``least_scanned`` codes. More cells are
    probed if an exact search on a sample of a few hundred questions shows that the target
    ``recall`` requires it. If the input is no larger than that sample, all codes are scanned.

    The scan reads only ids and codes. Vectors are then read only from cells with shortlisted
    candidates, since Parquet skips the others.
    """
    shortlist_size = max(shortlist, k)
    min_scanned = max(least_scanned, shortlist_size)
    valid_questions = questions.filter(
        is_usable_vector(col("embedding"), index.dimension)
    )
    staged_questions, num_questions = stage_and_count(
        valid_questions.select("question_id", "embedding")
    )
    num_probes = len(index.centres)
    if index.sizes.sum() > min_scanned and num_questions > AnnConfig.trial_questions:
        sample = sample_deterministically(
            staged_questions, "question_id", AnnConfig.trial_questions, num_questions
        )
        num_probes = estimate_probe_count(sample, index, k, recall)
    logger.info(
        "Scanning at least %d of %d cells and %d codes",
        num_probes,
        len(index.centres),
        min_scanned,
    )
    probe_cells = select_probe_cells(
        index.centres, index.sizes, num_probes, min_scanned
    ).cast("array<int>")
    zone_size = _SCANS_PER_ZONE * max(min_scanned, int(num_probes * index.sizes.mean()))
    shortlists = _build_shortlists(
        stage(staged_questions.withColumn("cells", probe_cells)),
        index,
        shortlist_size,
        zone_size,
    )
    hits = top_n_per_key(
        _rescore_shortlists(staged_questions, shortlists, index, k, shortlist_size),
        ["question_id"],
        tiles.hit_sort_order(),
        k,
    )
    return hits.select("question_id", "rank", "chunk_id", "score")


def _build_shortlists(
    asked: DataFrame, index: PQIndex, shortlist_size: int, zone_size: int
) -> DataFrame:
    """Return the top ``shortlist_size`` candidates by PQ score in each question's ``cells``."""
    zones = _assign_cells_to_zones(index, zone_size)
    probe_zones = array_distinct(transform("cells", partial(_lookup_zone, zones)))
    questions_by_zone = asked.withColumn("scope", explode(probe_zones)).withColumn(
        "cells",
        F.filter("cells", lambda cell: _lookup_zone(zones, cell) == col("scope")),
    )
    zone = _lookup_zone(zones, col("cell")).alias("scope")
    fields = [
        asked.schema["question_id"],
        *index.vectors.select("chunk_id", "cell").schema,
    ]
    approx_hits = tiles.score_in_tiles(
        questions_by_zone,
        index.vectors.select("chunk_id", "cell", "code", zone),
        partial(_top_k_by_code, index.codebook, shortlist_size),
        partial(tiles.keep_best, k=shortlist_size),
        StructType(fields).add("score", "double").toNullable(),
        question_row_bytes=8 * index.dimension
        + 64 * shortlist_size
        + 4 * int(np.bincount(zones).max()),
        corpus_row_bytes=len(index.codebook.entries) + 64,
        whole_tiles=True,
    )
    return top_n_per_key(
        approx_hits, ["question_id"], tiles.hit_sort_order(), shortlist_size
    )


def _rescore_shortlists(
    asked: DataFrame, shortlists: DataFrame, index: PQIndex, k: int, shortlist_size: int
) -> DataFrame:
    """Compute exact scores for ``shortlists``, keeping the top ``k`` per question and zone.

    Each question is shuffled once per zone with its candidate ids, rather than once per pair.
    """
    zone = _lookup_zone(
        _assign_cells_to_zones(index, _RESCORE_ZONE_SIZE), col("cell")
    ).alias("scope")
    aggregations = [
        collect_list("chunk_id").alias("chunk_ids"),
        collect_set("cell").alias("cells"),
    ]
    questions_by_zone = stage(
        lookup_join(
            shortlists.groupBy("question_id", zone).agg(*aggregations),
            asked,
            "question_id",
        )
    )
    cells = (
        questions_by_zone.select(explode("cells")).distinct().toArrow()[0].to_pylist()
    )
    fields = [asked.schema["question_id"], index.vectors.schema["chunk_id"]]
    return tiles.score_in_tiles(
        questions_by_zone.drop("cells"),
        index.vectors.filter(col("cell").isin(cells)).select(
            "chunk_id", "embedding", zone
        ),
        partial(_top_k_by_exact_score, k),
        partial(tiles.keep_best, k=k),
        StructType(fields).add("score", "double").toNullable(),
        question_row_bytes=8 * index.dimension + 32 * shortlist_size,
        corpus_row_bytes=8 * index.dimension + 64,
        whole_tiles=True,
    )


def _assign_cells_to_zones(index: PQIndex, zone_size: int) -> np.ndarray:
    """Return each cell's zone, clustering cells into zones of about ``zone_size`` vectors."""
    num_zones = int(np.clip(index.sizes.sum() // zone_size, 1, len(index.centres)))
    return _find_nearest_centres(index.centres, _fit_k_means(index.centres, num_zones))


def _lookup_zone(zones: np.ndarray, cell: Column) -> Column:
    return get(split(lit(",".join(map(str, zones))), ",").cast("array<int>"), cell)


def _top_k_by_code(
    codebook: Codebook, k: int, asked: pa.Table, coded: pa.Table
) -> dict[str, Any]:
    """Return the top ``k`` PQ hits in each question's ``cells``, by ``tiles.hit_sort_order``."""
    coded = coded.sort_by([("chunk_id", "descending")])
    packed = coded["code"].cast(pa.binary(len(codebook.entries))).combine_chunks()
    num_codes = len(packed)
    width = packed.type.byte_width
    codes = np.frombuffer(
        packed.buffers()[1], np.uint8, num_codes * width, packed.offset * width
    )
    codes = codes.reshape(-1, width)
    unit_vectors = normalize_rows(to_matrix(asked["embedding"]))
    unit_vectors_f32 = unit_vectors.astype(np.float32)
    tolerance = 2 * (unit_vectors.shape[1] + 2) * np.finfo(np.float32).eps
    # Pack score and row index into one sort key. Later rows have smaller ids and win ties.
    top_keys = np.full((len(unit_vectors), k), _NO_HIT_SENTINEL)
    thresholds = np.full(len(unit_vectors), -np.inf, np.float32)
    for cell_questions, cell_rows in _iter_cell_batches(
        asked["cells"].combine_chunks(), coded["cell"].to_numpy()
    ):
        rows = cell_rows[_last_k_indices_per_code(packed.take(cell_rows), k)]
        decoded = codebook.directions(codes[rows])
        decoded_f32 = decoded.astype(np.float32)
        for block in tiles.iter_row_blocks(len(cell_questions), len(rows) + k):
            block_questions = cell_questions[block]
            question_idx, row_idx = _select_candidates(
                unit_vectors_f32[block_questions] @ decoded_f32.T,
                thresholds[block_questions],
                k,
                tolerance,
            )
            scores = _paired_dot_products(
                unit_vectors, block_questions[question_idx], decoded, row_idx
            )
            updated = _update_top_k(
                top_keys,
                block_questions[question_idx],
                tiles.quantize_scores(scores) * num_codes + rows[row_idx],
            )
            thresholds[updated] = top_keys[updated, 0] // num_codes / tiles.SCORE_SCALE
    question_idx, hit_idx = np.nonzero(top_keys != _NO_HIT_SENTINEL)
    score, row_idx = np.divmod(top_keys[question_idx, hit_idx], num_codes)
    return {
        "question_id": asked["question_id"].take(question_idx),
        "chunk_id": coded["chunk_id"].take(row_idx),
        "cell": coded["cell"].take(row_idx),
        "score": score / tiles.SCORE_SCALE,
    }


def _iter_cell_batches(
    probe_lists: pa.Array, cells: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the question and row indices of each probed cell, batching large cells."""
    probe_cells, question_idx = (
        probe_lists.flatten().to_numpy(),
        pc.list_parent_indices(probe_lists).to_numpy(),
    )
    order = np.argsort(probe_cells, kind="stable")
    rows = np.argsort(cells, kind="stable")
    probe_cells, question_idx = probe_cells[order], question_idx[order]
    for cell_rows in np.split(rows, tiles.find_run_starts(cells[rows])[1:]):
        first, end = (
            probe_cells.searchsorted(cells[cell_rows[0]], side)
            for side in ("left", "right")
        )
        for start in range(0, len(cell_rows) if first < end else 0, _DECODE_BATCH_SIZE):
            yield question_idx[first:end], cell_rows[start : start + _DECODE_BATCH_SIZE]


def _last_k_indices_per_code(codes: pa.Array, k: int) -> np.ndarray:
    """Return the last ``k`` indices of each code. Duplicates tie, so no others can be hits."""
    code_ids = codes.dictionary_encode().indices.to_numpy()
    order = np.argsort(code_ids, kind="stable")
    return order[code_ids[order] != np.append(code_ids[order], np.full(k, -1))[k:]]


def _select_candidates(
    approx_scores: np.ndarray, thresholds: np.ndarray, k: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of scores that reach their row's threshold and top ``k``, within tolerance."""
    mask = approx_scores >= thresholds[:, None] - tolerance
    rows_over_k = np.flatnonzero(mask.sum(axis=1, dtype=np.uint16) > k)
    if len(rows_over_k):
        scores = approx_scores[rows_over_k]
        mask[rows_over_k] = (
            scores >= np.partition(scores, -k, axis=1)[:, -k, None] - tolerance
        )
    # The mask is sparse, so it is much faster to bit-pack it and scan eight entries at a time.
    packed = np.packbits(mask)
    nonzero_bytes = np.flatnonzero(packed != 0)
    bits = np.flatnonzero(np.unpackbits(packed[nonzero_bytes]).view(bool))
    return np.divmod(8 * nonzero_bytes[bits >> 3] + (bits & 7), approx_scores.shape[1])


def _update_top_k(
    top_keys: np.ndarray, rows: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Merge ``keys`` into their ``rows`` of ``top_keys`` in place and return the distinct rows.

    ``rows`` must be sorted. Each updated row then starts with its smallest retained key.
    """
    k = top_keys.shape[1]
    starts = tiles.find_run_starts(rows)
    updated_rows = rows[starts]
    counts = np.diff(starts, append=len(rows))
    max_count = counts.max(initial=0)
    merged = np.hstack(
        [
            top_keys[updated_rows],
            np.full((len(updated_rows), max_count), _NO_HIT_SENTINEL),
        ]
    )
    merged[:, k:][np.arange(max_count) < counts[:, None]] = keys
    merged.partition(-k, axis=1)
    top_keys[updated_rows] = merged[:, -k:]
    return updated_rows


def _top_k_by_exact_score(k: int, asked: pa.Table, vectors: pa.Table) -> dict[str, Any]:
    """Return each question's top ``k`` ``chunk_ids`` by exact score against ``vectors``."""
    shortlists = asked["chunk_ids"].combine_chunks()
    positions = pc.index_in(shortlists.flatten(), vectors["chunk_id"].combine_chunks())
    question_idx = (
        pc.list_parent_indices(shortlists).filter(positions.is_valid()).to_numpy()
    )
    row_idx = positions.drop_null().to_numpy()
    left, right = (
        normalize_rows(to_matrix(table["embedding"])) for table in (asked, vectors)
    )
    # Report scores at the same precision used for ranking.
    scores = (
        tiles.quantize_scores(_paired_dot_products(left, question_idx, right, row_idx))
        / tiles.SCORE_SCALE
    )
    ids = asked["question_id"].take(question_idx), vectors["chunk_id"].take(row_idx)
    hits = tiles.keep_best(
        pa.table([*ids, scores], ["question_id", "chunk_id", "score"]), k
    )
    return dict(zip(hits.column_names, hits.columns, strict=True))


def _paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    dot_products = np.empty(len(left_rows))
    # Small blocks keep the gathered rows of both sides in the CPU cache.
    for block in tiles.iter_row_blocks(len(dot_products), 16 * left.shape[1]):
        dot_products[block] = row_dot_products(
            left.take(left_rows[block], 0), right.take(right_rows[block], 0)
        )
    return dot_products


def _parts(entries: np.ndarray) -> list[np.ndarray]:
    """Return the dimension indices of the subspace encoded by each byte of a code."""
    dimensions = np.arange(entries.shape[2])
    return [dimensions, *np.array_split(dimensions, len(entries) - 1)]


def _fit_k_means(points: np.ndarray, num_clusters: int = BYTE_VALUES) -> np.ndarray:
    """Fit ``num_clusters`` centroids, repeating some if there are too few distinct points."""
    distinct = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centres = distinct[np.arange(num_clusters) % len(distinct)]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centres(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=num_clusters)[:, None]
        np.divide(sums, cluster_sizes, out=centres, where=cluster_sizes > 0)
    return centres


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_squared_norms = row_dot_products(centres, centres) / 2
    blocks = tiles.iter_row_blocks(len(points), len(centres))
    return np.concatenate(
        [
            (points[block] @ centres.T - half_squared_norms).argmax(axis=1)
            for block in blocks
        ]
    )
