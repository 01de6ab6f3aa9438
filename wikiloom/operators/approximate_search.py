"""Approximate cosine search, for when there are too many questions for brute-force search.

The corpus is clustered into cells (an IVF index), and each question probes only its nearest cells.
The required probe count depends on the data, so by default it is estimated on every search.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, asc, col, explode, floor

from wikiloom.functions.vectors import is_usable_vector, to_matrix
from wikiloom.operators.relational import (
    sample_deterministically,
    first_per_key,
    lookup_join,
    top_n_per_key,
)
from wikiloom.operators.tiles import SCORE_SCALE, hit_sort_order, iter_row_blocks
from wikiloom.operators.vector_search import find_nearest
from wikiloom.settings import AnnConfig
from wikiloom.sources.scratch import stage, stage_and_count

logger = logging.getLogger(__name__)

# A 128-bit hash is enough to identify a vector, and is far cheaper as a grouping and join key.
_DIGEST_EXPR = "struct(xxhash64(1, embedding), xxhash64(2, embedding)) AS digest"


@dataclass(frozen=True)
class CellIndex:
    """An IVF index: ``vectors`` with their assigned ``cell``, and each cell's centroid and size."""

    vectors: DataFrame
    centres: np.ndarray
    sizes: np.ndarray

    @property
    def dimension(self) -> int:
        return self.centres.shape[1]


def approximate_nearest_neighbors(
    questions: DataFrame, index: CellIndex, k: int, settings: AnnConfig = AnnConfig()
) -> DataFrame:
    """Return the approximate top ``k`` hits for each question, with exact scores.

    ``settings`` controls recall. Questions with identical embeddings are searched only once.
    """
    valid_questions = questions.filter(
        is_usable_vector(col("embedding"), index.dimension)
    )
    staged_questions, num_questions = stage_and_count(
        valid_questions.selectExpr("question_id", "embedding", _DIGEST_EXPR)
    )
    sample = sample_deterministically(
        staged_questions, "question_id", settings.trial_questions, num_questions
    )
    num_probes = settings.probes or estimate_probe_count(
        sample, index, k, settings.recall
    )
    logger.info(
        "Searching %d of %d cells for each question", num_probes, len(index.centres)
    )
    distinct_questions = stage(
        first_per_key(staged_questions, ["digest"], [asc("question_id")]).withColumn(
            "cells", select_probe_cells(index.centres, index.sizes, num_probes, k)
        )
    )
    cell_queries = distinct_questions.withColumn("scope", explode("cells"))
    hits = find_nearest(
        cell_queries,
        index.vectors.withColumnRenamed("cell", "scope"),
        k,
        index.dimension,
    )
    id_mapping = lookup_join(
        staged_questions,
        distinct_questions.selectExpr("digest", "question_id AS searched_as"),
        "digest",
    )
    all_hits = lookup_join(
        id_mapping, hits.withColumnRenamed("question_id", "searched_as"), "searched_as"
    )
    # Round scores to the precision used for ranking.
    score = floor(col("score") * SCORE_SCALE + 0.5) / SCORE_SCALE
    return all_hits.select("question_id", "rank", "chunk_id", score.alias("score"))


def build_knn_graph(
    index: CellIndex, k: int, settings: AnnConfig = AnnConfig()
) -> DataFrame:
    """Find ``k`` approximate neighbors per indexed vector (``question_id``), excluding itself."""
    queries = index.vectors.select(col("chunk_id").alias("question_id"), "embedding")
    hits = approximate_nearest_neighbors(queries, index, k + 1, settings)
    neighbors = hits.filter(col("question_id") != col("chunk_id"))
    return top_n_per_key(neighbors, ["question_id"], hit_sort_order(), k)


def estimate_probe_count(
    sample: DataFrame, index: CellIndex, k: int, recall: float
) -> int:
    """Estimate the probe count needed to reach ``recall``, using an exact search on ``sample``."""
    questions = sample.toArrow()
    if not questions.num_rows or not index.sizes.any():
        return 1
    exact_hits = find_nearest(
        sample, index.vectors, k, index.dimension, carry=["cell"]
    ).toArrow()
    similarities = to_matrix(questions["embedding"]) @ index.centres.T
    cell_ranks = (
        np.argsort(np.argsort(-similarities, axis=1, kind="stable"), axis=1) + 1
    )
    row_indices = pc.index_in(
        exact_hits["question_id"], questions["question_id"].combine_chunks()
    ).to_numpy()
    return int(
        np.quantile(
            cell_ranks[row_indices, exact_hits["cell"].to_numpy()],
            recall,
            method="higher",
        )
    )


def select_probe_cells(
    centroids: np.ndarray, cell_sizes: np.ndarray, num_probes: int, k: int
) -> Column:
    """Select the ``num_probes`` nearest cells per ``embedding``, or more to cover ``k`` vectors."""

    def select_cells(embeddings: pa.Array) -> pa.Array:
        vectors = to_matrix(embeddings)
        cells, counts = [], []
        for block in iter_row_blocks(len(vectors), max(len(centroids), 1)):
            ranked_cells = np.argsort(-(vectors[block] @ centroids.T), axis=1)
            ranked_sizes = cell_sizes[ranked_cells]
            probe_mask = (np.arange(len(centroids)) < num_probes) | (
                ranked_sizes.cumsum(axis=1) - ranked_sizes < k
            )
            cells.append(ranked_cells[probe_mask])
            counts.append(probe_mask.sum(axis=1))
        offsets = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(cells))

    return arrow_udf(select_cells, "array<long>")("embedding")
