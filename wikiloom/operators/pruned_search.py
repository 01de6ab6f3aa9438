"""Exact cosine search that scores only the vectors which could be among the best.

Angles obey the triangle inequality. So a vector at the angle ``b`` from its cell's centre lies at
least ``|a - b|`` from a question at the angle ``a`` from that centre. Each cell is divided into
thin rings around its centre. A first search of the nearest cell gives ``k`` true hits, and the
worst of them sets the question's ``reach``: no ring that is further away than that can hold a
better one.

Cells are grouped into zones of about one tile. A question goes only to the zones within its reach,
and there it is scored only against the rings that are.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, from_json, get, lit
from pyspark.sql.types import StructType

from wikiloom.functions.vectors import (
    pairwise_cosine_similarity,
    is_usable_vector,
    row_dot_products,
    to_matrix,
    normalize_rows,
)
from wikiloom.operators import tiles
from wikiloom.operators.approximate_search import CellIndex, select_probe_cells
from wikiloom.operators.relational import top_n_per_key
from wikiloom.operators.vector_search import find_nearest
from wikiloom.sources.scratch import stage

NUM_RINGS = 96
_RING_WIDTH = np.pi / NUM_RINGS
# Scores that differ by less than this may tie when they are rounded.
_SCORE_MARGIN = 2 / tiles.SCORE_SCALE
# An angle worked out from a cosine near 1 is off by up to the root of the rounding error.
_ANGLE_MARGIN = 1e-6


class PrunedSearchResult(NamedTuple):
    """The ``hits``, and as ``effort`` each question's ``pairs_scored`` of ``pairs_in_all``."""

    hits: DataFrame
    effort: DataFrame


@dataclass(frozen=True)
class _Rings:
    """For each cell its centre and zone, and how many members lie inside each of its rings."""

    centres: np.ndarray
    zones: np.ndarray
    inside: np.ndarray

    @classmethod
    def of(cls, index: CellIndex, zone_size: int) -> "_Rings":
        counts = index.vectors.groupBy("cell", "ring").count().toArrow()
        cell, ring, members = (column.to_numpy() for column in counts.columns)
        inside = np.zeros((len(index.centres), NUM_RINGS + 1), np.int64)
        inside[cell, ring + 1] = members
        sizes = inside.sum(axis=1)
        return cls(
            index.centres, (sizes.cumsum() - sizes) // zone_size, inside.cumsum(axis=1)
        )

    def in_reach(
        self, units: np.ndarray, bars: np.ndarray, cells: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each question and cell, the range of rings whose members may pass its bar."""
        angles = _cosines_to_angles(units @ self.centres[cells].T)
        reach = _cosines_to_angles(bars)[:, None] + _ANGLE_MARGIN
        return _angles_to_rings(angles - reach), _angles_to_rings(angles + reach) + 1


def assign_ring(centres: np.ndarray) -> Column:
    """The ring around the centre of its ``cell`` in which each ``embedding`` lies."""

    def place(embeddings: pa.Array, cells: pa.Array) -> pa.Array:
        closeness = row_dot_products(
            normalize_rows(to_matrix(embeddings)), centres[cells.to_numpy()]
        )
        return pa.array(_angles_to_rings(_cosines_to_angles(closeness)))

    return arrow_udf(place, "long")("embedding", "cell")


def search_with_pruning(
    questions: DataFrame, index: CellIndex, k: int, zone_size: int = 10_000
) -> PrunedSearchResult:
    """Exactly the hits of ``nearest``, ties included, however good or bad the index's cells are."""
    rings = _Rings.of(index, zone_size)
    usable = questions.filter(is_usable_vector(col("embedding"), index.dimension))
    barred = _with_score_thresholds(
        usable.select("question_id", "embedding"), index, rings, k
    )
    routed = stage(
        barred.withColumn("route", _route_to_zones(rings))
        .select("*", "route.*")
        .drop("route")
    )
    visits = routed.select(
        "question_id", "embedding", "bar", explode("zones").alias("scope")
    )
    zone = get(
        from_json(lit(str(rings.zones.tolist())), "array<long>"), expr("int(cell)")
    )
    corpus = index.vectors.select(
        "chunk_id", "embedding", "cell", "ring", zone.alias("scope")
    )
    fields = [questions.schema["question_id"], corpus.schema["chunk_id"]]
    row_bytes = 8 * index.dimension + 64
    found = tiles.score_in_tiles(
        visits,
        corpus,
        partial(_score_rings, rings, k),
        partial(tiles.keep_best, k=k),
        StructType(fields).add("score", "double").toNullable(),
        row_bytes,
        row_bytes,
    )
    hits = top_n_per_key(found, ["question_id"], tiles.hit_sort_order(), k)
    in_all = lit(int(rings.inside[:, -1].sum())).cast("long").alias("pairs_in_all")
    return PrunedSearchResult(
        hits.select("question_id", "rank", "chunk_id", "score"),
        routed.select("question_id", "pairs_scored", in_all),
    )


def _with_score_thresholds(
    questions: DataFrame, index: CellIndex, rings: _Rings, k: int
) -> DataFrame:
    """Add the nearest ``cells`` and a ``bar`` that ``k`` of their members pass, or all."""
    nearest_cells = select_probe_cells(index.centres, rings.inside[:, -1], 1, k)
    placed = stage(questions.withColumn("cells", nearest_cells))
    members = index.vectors.withColumnRenamed("cell", "scope")
    hits = find_nearest(
        placed.withColumn("scope", explode("cells")), members, k, index.dimension
    )
    bar = (col("score") - _SCORE_MARGIN).alias("bar")
    bars = hits.filter(col("rank") == k).select("question_id", bar)
    return placed.join(bars, "question_id", "left").fillna({"bar": -2.0})


def _route_to_zones(rings: _Rings) -> Column:
    """The ``zones`` that each question must visit, and the ``pairs_scored`` in both searches."""
    every_cell = np.arange(len(rings.centres))
    zone_starts = tiles.find_run_starts(rings.zones)

    def routes(
        units: np.ndarray, bars: np.ndarray, probed: list[list[int]]
    ) -> Iterator[dict]:
        for block in tiles.iter_row_blocks(len(units), max(len(every_cell), 1)):
            first, end = rings.in_reach(units[block], bars[block], slice(None))
            pairs = rings.inside[every_cell, end] - rings.inside[every_cell, first]
            by_zone = np.add.reduceat(pairs, zone_starts, axis=1)
            for counts, cells in zip(by_zone, probed[block], strict=True):
                scored = counts.sum() + rings.inside[cells, -1].sum()
                yield {
                    "zones": rings.zones[zone_starts[counts > 0]],
                    "pairs_scored": scored,
                }

    def route(embeddings: pa.Array, bars: pa.Array, probed: pa.Array) -> pa.Array:
        found = routes(
            normalize_rows(to_matrix(embeddings)), bars.to_numpy(), probed.to_pylist()
        )
        kind = pa.struct({"zones": pa.list_(pa.int64()), "pairs_scored": pa.int64()})
        return pa.array(list(found), kind)

    return arrow_udf(route, "zones array<long>, pairs_scored long")(
        "embedding", "bar", "cells"
    )


def _score_rings(
    rings: _Rings, k: int, asked: pa.Table, candidates: pa.Table
) -> dict[str, Any]:
    """Each question's ``k`` best among the candidates that pass its bar."""
    candidates = candidates.sort_by([("cell", "ascending"), ("ring", "ascending")])
    units = normalize_rows(to_matrix(asked["embedding"]))
    vectors = to_matrix(candidates["embedding"])
    cell = candidates["cell"].to_numpy()
    ring = candidates["ring"].to_numpy()
    bars = asked["bar"].to_numpy()
    starts = tiles.find_run_starts(cell * NUM_RINGS + ring)
    passed = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    waiting = 0

    def best_so_far() -> pa.Table:
        question, row, score = map(np.concatenate, zip(*passed, strict=True))
        ids = asked["question_id"].take(question), candidates["chunk_id"].take(row)
        names = ["question_id", "chunk_id", "question", "row", "score"]
        return tiles.keep_best(pa.table([*ids, question, row, score], names), k)

    for start, stop in zip(starts, [*starts[1:], len(cell)], strict=True):
        if start == 0 or cell[start] != cell[start - 1]:
            first, end = (
                edge[:, 0] for edge in rings.in_reach(units, bars, cell[[start]])
            )
        near = np.flatnonzero((first <= ring[start]) & (ring[start] < end))
        for block in tiles.iter_row_blocks(len(near), stop - start):
            scores = pairwise_cosine_similarity(units[near[block]], vectors[start:stop])
            question, row = np.nonzero(scores >= bars[near[block], None])
            passed.append((near[block][question], start + row, scores[question, row]))
            # Masses of equal vectors can all pass a bar, so the hits are thinned out as they come.
            if (waiting := waiting + len(row)) > max(20 * k * len(units), 100_000):
                best = best_so_far()
                passed[:], waiting = [
                    tuple(column.to_numpy() for column in best.columns[2:])
                ], 0
    best = best_so_far()
    return {name: best[name] for name in ("question_id", "chunk_id", "score")}


def _cosines_to_angles(closeness: np.ndarray) -> np.ndarray:
    return np.arccos(closeness.clip(-1, 1))


def _angles_to_rings(angles: np.ndarray) -> np.ndarray:
    return (angles / _RING_WIDTH).clip(0, NUM_RINGS - 1).astype(np.int64)
