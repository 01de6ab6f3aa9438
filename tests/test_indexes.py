"""Tests comparing pruned and product quantization (PQ) vector search with brute-force search."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    collect_sorted_tuples,
)
from wikiloom.functions.vectors import from_matrix
from wikiloom.operators import tiles
from wikiloom.operators.product_codes import search_pq_index
from wikiloom.operators.pruned_search import search_with_pruning
from wikiloom.operators.tiles import TILE_BYTES_SETTING
from wikiloom.operators.vector_search import find_nearest
from wikiloom.plans import tables
from wikiloom.plans.vector_space import build_pq_index, build_index, open_pq_index
from wikiloom.settings import AnnConfig, ProductQuantizationConfig
from wikiloom.sources.store import Store

DIMENSION = 18


def vectors(spark, id_column, matrix):
    rows = [(f"{i:05}", row) for i, row in enumerate(matrix.tolist())]
    return create_df(spark, f"{id_column} string, embedding array<float>", rows)


def generate_clustered_vectors(count, seed, noise=0.25):
    centroids = np.random.default_rng(0).normal(size=(12, DIMENSION))
    rng = np.random.default_rng(seed)
    return rng.choice(centroids, count) + noise * rng.normal(size=(count, DIMENSION))


def collect_scores(hits_df):
    return {row[:2]: row[2] for row in collect_sorted_tuples(hits_df.drop("rank"))}


def get_scored_fraction(search_result):
    scored, total = map(
        sum,
        zip(
            *collect_sorted_tuples(search_result.effort.drop("question_id")),
            strict=True,
        ),
    )
    return scored / total


@pytest.fixture(scope="module")
def corpus(spark):
    return vectors(spark, "chunk_id", generate_clustered_vectors(3000, 1))


@pytest.fixture(scope="module")
def questions(spark):
    return vectors(
        spark,
        "question_id",
        np.vstack([generate_clustered_vectors(60, 2), np.zeros(DIMENSION)]),
    )


@pytest.mark.parametrize("tile_bytes", ["33554432", "10000"])
def test_pruned_search_matches_brute_force_and_skips_most_pairs(
    spark, corpus, questions, set_conf, tile_bytes
):
    expected = collect_dicts(find_nearest(questions, corpus, 5, DIMENSION))
    index = build_index(Store(spark), "index", corpus, DIMENSION)
    set_conf(TILE_BYTES_SETTING, tile_bytes)
    search_result = search_with_pruning(questions, index, 5, zone_size=500)
    assert_same_rows(collect_dicts(search_result.hits), expected)
    assert get_scored_fraction(search_result) < 0.15


@pytest.mark.parametrize("k", [3, 2500])
def test_pruned_search_is_exact_with_ties_opposite_vectors_duplicates_and_degenerate_cells(
    spark, k
):
    basis = np.eye(DIMENSION)
    rng = np.random.default_rng(3)
    collinear = np.ones((2000, DIMENSION)) * rng.integers(1, 9, (2000, 1))
    corpus_matrix = np.vstack(
        [basis, -basis, collinear, rng.integers(-1, 2, (200, DIMENSION))]
    )
    query_matrix = np.vstack(
        [basis[:3], -collinear[:1], corpus_matrix[-6:], *[collinear[: 70 * (k == 3)]]]
    )
    corpus_df = vectors(spark, "chunk_id", corpus_matrix)
    questions_df = vectors(spark, "question_id", query_matrix)
    index = build_index(
        Store(spark), "index", corpus_df, DIMENSION, AnnConfig(cells=7, passes=1)
    )
    hits_df = search_with_pruning(questions_df, index, k).hits
    assert_same_rows(
        collect_dicts(hits_df),
        collect_dicts(find_nearest(questions_df, corpus_df, k, DIMENSION)),
    )


@pytest.mark.parametrize("tile_bytes", ["33554432", "60000"])
def test_pq_search_has_high_recall_with_compact_codes(
    spark, corpus, questions, set_conf, tile_bytes
):
    exact_scores = collect_scores(find_nearest(questions, corpus, 5, DIMENSION))
    store = Store(spark)
    build_pq_index(
        store,
        corpus,
        DIMENSION,
        ProductQuantizationConfig(parts=4, training_vectors=1500),
    )
    set_conf(TILE_BYTES_SETTING, tile_bytes)
    hits_df = search_pq_index(
        questions, open_pq_index(Store(spark, store.root)), 5, shortlist=40
    )
    pq_scores = collect_scores(hits_df)
    common_pairs = pq_scores.keys() & exact_scores.keys()
    assert len(pq_scores) == len(exact_scores) and len(common_pairs) >= 0.95 * len(
        exact_scores
    )
    assert all(
        pq_scores[pair] == pytest.approx(exact_scores[pair], abs=1e-9)
        for pair in common_pairs
    )

    (table_dir,) = store.locations(tables.CODED_VECTORS)
    (file,) = Path(table_dir.removeprefix("file:")).glob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    column_sizes = {
        column["path_in_schema"].split(".")[0]: column["total_compressed_size"]
        for column in columns
    }
    assert 5 * (column_sizes["code"] + column_sizes["cell"]) < column_sizes["embedding"]


def test_pq_search_scans_only_nearby_cells_in_large_corpus(spark, monkeypatch):
    matrix = generate_clustered_vectors(90_000, 4, noise=0.5).astype(np.float32)
    table = pa.table(
        {"chunk_id": np.arange(90_000).astype(str), "embedding": from_matrix(matrix)}
    )
    store = Store(spark)
    questions_df = vectors(
        spark, "question_id", generate_clustered_vectors(400, 5, noise=0.5)
    )
    corpus_df = store.replace("corpus", spark.createDataFrame(table))
    exact_scores = collect_scores(find_nearest(questions_df, corpus_df, 5, DIMENSION))
    index = build_pq_index(
        store,
        corpus_df,
        DIMENSION,
        ProductQuantizationConfig(parts=6, training_vectors=1500),
    )
    original_score_in_tiles = tiles.score_in_tiles
    pair_counts = []

    def score_in_tiles_spy(probes_df, vectors_df, *args, **kwargs):
        if "cells" in probes_df.columns:
            pair_counts.append(
                probes_df.selectExpr("explode(cells) cell")
                .join(vectors_df, "cell")
                .count()
            )
        elif "code" in vectors_df.columns:
            pair_counts.append(probes_df.count() * vectors_df.count())
        return original_score_in_tiles(probes_df, vectors_df, *args, **kwargs)

    monkeypatch.setattr(tiles, "score_in_tiles", score_in_tiles_spy)
    pq_scores = collect_scores(search_pq_index(questions_df, index, 5, shortlist=40))
    assert 0 < sum(pair_counts) < 400 * 30_000
    assert len(pq_scores) == len(exact_scores) and len(
        pq_scores.keys() & exact_scores.keys()
    ) >= 0.99 * len(exact_scores)
    assert len(index.centres) > 256 and index.sizes.sum() == 90_000


def test_pq_search_probes_more_cells_for_unclustered_vectors(spark, set_conf):
    rng = np.random.default_rng(6)
    corpus_matrix = rng.normal(size=(3000, DIMENSION))
    query_matrix = rng.normal(size=(600, DIMENSION))
    corpus_matrix[:500] = query_matrix[0]
    corpus_df = vectors(spark, "chunk_id", corpus_matrix)
    questions_df = vectors(spark, "question_id", query_matrix)
    exact_scores = collect_scores(find_nearest(questions_df, corpus_df, 5, DIMENSION))
    index = build_pq_index(
        Store(spark), corpus_df, DIMENSION, ProductQuantizationConfig(parts=6)
    )
    set_conf(TILE_BYTES_SETTING, "150000")
    pq_scores = collect_scores(
        search_pq_index(questions_df, index, 5, shortlist=40, least_scanned=1)
    )
    assert len(pq_scores) == len(exact_scores) and len(
        pq_scores.keys() & exact_scores.keys()
    ) >= 0.97 * len(exact_scores)
    assert [
        int(chunk_id) for question_id, chunk_id in pq_scores if question_id == "00000"
    ] == [0, 1, 2, 3, 4]
