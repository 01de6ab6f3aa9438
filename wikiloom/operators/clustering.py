"""Spherical k-means clustering of embeddings by cosine similarity.

Input rows have a ``chunk_id`` and a valid ``embedding``. Only centres are carried between
iterations, so memory usage scales with the number of clusters rather than the number of vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, min_by, pmod, xxhash64

from wikiloom.functions.vectors import (
    from_matrix,
    row_dot_products,
    to_matrix,
    normalize_rows,
    vector_sum,
)
from wikiloom.operators.tiles import iter_row_blocks

# Size limit for the centre matrix, which is sent to every task.
MAX_CENTRE_BYTES = 256 * 1024 * 1024

_MAX_ITERATIONS = 200
# Cosine similarities that match to this many decimal places are treated as ties.
_DECIMALS = 12
_SAME_DIRECTION_THRESHOLD = 1 - 10.0 ** (1 - _DECIMALS)

_PARTIAL_SUMS_SCHEMA = """
    cluster_id long, members long, moved long, total array<double>,
    worst_fit double, outlier array<double>
"""


@dataclass(frozen=True)
class ClusteringResult:
    """Fitted clusters: ``anchors`` determine assignments, and ``centres`` are the cluster means."""

    anchors: np.ndarray
    centres: np.ndarray

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return each vector's ``cluster_id`` and its cosine ``similarity`` to the cluster centre."""
        unit_centres = normalize_rows(self.centres)

        def assign_batch(embeddings: pa.Array) -> pa.Array:
            unit_vectors = normalize_rows(to_matrix(embeddings))
            cluster_ids = nearest_centre_indices(unit_vectors, self.anchors)
            columns = [
                cluster_ids,
                row_dot_products(unit_vectors, unit_centres[cluster_ids]),
            ]
            return pa.StructArray.from_arrays(columns, ["cluster_id", "similarity"])

        assignment = arrow_udf(assign_batch, "cluster_id long, similarity double")(
            "embedding"
        )
        return vectors.select("chunk_id", assignment.alias("placed")).select(
            "chunk_id", "placed.*"
        )


def nearest_cluster(centres: np.ndarray) -> Column:
    """Return the index of the centre nearest each ``embedding``. Centres must be unit vectors."""

    def predict_batch(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            nearest_centre_indices(normalize_rows(to_matrix(embeddings)), centres)
        )

    return arrow_udf(predict_batch, "long")("embedding")


def nearest_centre_indices(unit_vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    blocks = iter_row_blocks(len(unit_vectors), len(centres))
    return np.concatenate(
        [(unit_vectors[b] @ centres.T).round(_DECIMALS).argmax(axis=1) for b in blocks]
    )


def approximate_centres(
    vectors: DataFrame, k: int, dimension: int, iterations: int
) -> np.ndarray:
    """Return up to ``k`` unit-length centres after a fixed number of passes over all vectors."""
    centres = _initialize_centres(vectors, k, dimension)
    for _ in range(iterations if len(centres) else 0):
        sums = _sum_by_cluster(vectors, centres)
        means = normalize_rows(to_matrix(sums["total"]))
        new_seeds = _rank_outliers(to_matrix(sums["outlier"]), means)[: k - len(means)]
        centres = np.vstack([means, new_seeds])
    return centres


def fit_kmeans(
    vectors: DataFrame,
    num_vectors: int,
    k: int,
    dimension: int,
    tolerance: float = 0.02,
) -> ClusteringResult:
    """Fit ``k`` clusters, or one per distinct vector direction if there are fewer than ``k``.

    Iterates over the full table until the fraction of vectors closer to another cluster's centre
    than to their own is at most ``tolerance``. The result has no empty clusters.
    """
    anchors = _initialize_centres(vectors, k, dimension)
    if not num_vectors:
        return ClusteringResult(anchors, anchors)
    candidate = None
    for _ in range(_MAX_ITERATIONS):
        sums = _sum_by_cluster(
            vectors, anchors, candidate.anchors if candidate else None
        )
        if candidate and sums["moved"].to_numpy().sum() <= tolerance * num_vectors:
            return candidate
        centres = to_matrix(sums["total"]) / sums["members"].to_numpy()[:, None]
        new_seeds = _rank_outliers(to_matrix(sums["outlier"]), centres)[
            : k - len(centres)
        ]
        active_anchors = anchors[sums["cluster_id"].to_numpy()]
        candidate = (
            None if len(new_seeds) else ClusteringResult(active_anchors, centres)
        )
        anchors = np.vstack([normalize_rows(centres), new_seeds])
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _initialize_centres(vectors: DataFrame, k: int, dimension: int) -> np.ndarray:
    """Pick up to ``k`` initial centres by hashing vectors into buckets and taking one from each.

    Duplicate vectors count once, so a heavily repeated vector cannot dominate the seeds.
    """
    if 8 * k * dimension > MAX_CENTRE_BYTES:
        raise ValueError(
            f"{k} centres are too large for every task to hold; ask for fewer"
        )
    bucket = pmod(xxhash64("embedding"), lit(k)).alias("lot")
    seed = min_by("embedding", xxhash64("embedding")).alias("seed")
    seeds = vectors.groupBy(bucket).agg(seed).toArrow().sort_by("lot")["seed"]
    return normalize_rows(to_matrix(seeds)) if len(seeds) else np.empty((0, dimension))


def _rank_outliers(outliers: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return per-cluster outliers that differ from their centre as seeds, least similar first."""
    similarities = row_dot_products(outliers, normalize_rows(centres))
    order = np.argsort(similarities, kind="stable")
    return outliers[order[similarities[order] < _SAME_DIRECTION_THRESHOLD]]


def _sum_by_cluster(
    vectors: DataFrame, anchors: np.ndarray, prev_anchors: np.ndarray | None = None
) -> pa.Table:
    """Sum the vectors of each non-empty cluster and count reassignments since ``prev_anchors``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
            labels = nearest_centre_indices(unit_vectors, anchors)
            reassigned = labels != (
                labels
                if prev_anchors is None
                else nearest_centre_indices(unit_vectors, prev_anchors)
            )
            similarities = row_dot_products(unit_vectors, anchors[labels])
            order = np.lexsort((similarities, labels))
            ids, starts, counts = np.unique(
                labels[order], return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "cluster_id": ids,
                    "members": counts,
                    "moved": np.add.reduceat(reassigned[order], starts, dtype=np.int64),
                    "total": from_matrix(np.add.reduceat(unit_vectors[order], starts)),
                    "worst_fit": similarities[order[starts]],
                    "outlier": from_matrix(unit_vectors[order[starts]]),
                }
            )

    return (
        vectors.select("embedding")
        .mapInArrow(compute_partial_sums, _PARTIAL_SUMS_SCHEMA)
        .groupBy("cluster_id")
        .agg(
            F.sum("members").alias("members"),
            F.sum("moved").alias("moved"),
            vector_sum("total", anchors.shape[1]).alias("total"),
            min_by("outlier", "worst_fit").alias("outlier"),
        )
        .toArrow()
        .sort_by("cluster_id")
    )
