"""Exact nearest-neighbor search by cosine similarity.

Questions have a ``question_id`` and an ``embedding``; those with an unusable embedding return no
hits. A corpus has one row per ``chunk_id``, with a usable ``embedding``. Hits contain ids only, and
text is joined after top-k selection.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    explode,
    length,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from wikiloom.functions.vectors import (
    cosine_similarity,
    pairwise_cosine_similarity,
    is_usable_vector,
    to_matrix,
    normalize_rows,
)
from wikiloom.operators import tiles
from wikiloom.operators.relational import first_per_key, lookup_join, top_n_per_key
from wikiloom.sources.scratch import stage

_BINS_PER_UNIT = 10
_SEGMENTS_PER_HIT = 3
_QUESTION_BATCH_SIZE = 96


def find_nearest(
    questions: DataFrame,
    corpus: DataFrame,
    k: int,
    dimension: int,
    carry: Sequence[str] = (),
    one_per: str | None = None,
) -> DataFrame:
    """Return each question's top ``k`` chunks, with ``rank``, ``score`` and the ``carry`` columns.

    If ``one_per`` names a ``carry`` column, only the best chunk for each of its values is ranked.
    If both sides have a ``scope``, a question is compared only with corpus rows in the same scope.
    """
    if k < 1:
        raise ValueError(f"the number of hits must be at least 1, not {k}")

    def kernel(asked: pa.Table, candidates: pa.Table) -> dict[str, Any]:
        group_starts = None
        if one_per:
            candidates, group_starts = tiles.sort_into_runs(candidates, one_per)
        blocks = _iter_candidate_scores(asked, candidates, k, group_starts)
        projected = candidates.select(["chunk_id", *carry])
        return tiles.select_top_k_hits(
            asked["question_id"], projected, blocks, k, group_starts
        )

    fields = [
        questions.schema["question_id"],
        *corpus.select("chunk_id", *carry).schema,
    ]
    schema = StructType(fields).add("score", "double").toNullable()
    merge = partial(tiles.keep_best, k=k, one_per=one_per)
    hits = _score_corpus(questions, corpus, dimension, kernel, merge, schema, carry)
    if one_per:
        hits = first_per_key(hits, ["question_id", one_per], tiles.hit_sort_order())
    ranked = top_n_per_key(hits, ["question_id"], tiles.hit_sort_order(), k)
    return ranked.select("question_id", "rank", "chunk_id", *carry, "score")


def find_nearest_in_space_and_label(
    questions: DataFrame,
    corpus: DataFrame,
    chunks: DataFrame,
    pages: DataFrame,
    k: int,
    dimension: int,
) -> DataFrame:
    """Run ``find_nearest`` over pages matching each question's ``space_key`` and ``label_name``.

    A null filter matches every page.
    """
    wildcard = lit(None).cast("string")
    page_scopes = (
        pages.select(
            "id", "labels", explode(array("space_key", wildcard)).alias("space_key")
        )
        .withColumn("label_name", explode(array_union("labels", array(wildcard))))
        .select(
            col("id").alias("document_id"), _build_scope_key("space_key", "label_name")
        )
    )
    scoped_questions = questions.select(
        "*", _build_scope_key("space_key", "label_name")
    )
    return find_nearest(
        scoped_questions,
        _replicate_per_scope(corpus, chunks, page_scopes, scoped_questions),
        k,
        dimension,
        ["document_id"],
    )


def find_nearest_in_subtree(
    questions: DataFrame,
    corpus: DataFrame,
    chunks: DataFrame,
    hierarchy: DataFrame,
    k: int,
    dimension: int,
) -> DataFrame:
    """Run ``find_nearest`` over a question's ``root_page_id`` and its descendants in ``hierarchy``.

    A null root matches every page.
    """
    self_or_wildcard = explode(array("document_id", lit(None))).alias("root_page_id")
    edges = hierarchy.filter(col("page_id") != col("ancestor_id"))
    page_scopes = (
        chunks.select("document_id")
        .distinct()
        .select("document_id", self_or_wildcard)
        .union(edges.select("page_id", "ancestor_id"))
        .select("document_id", _build_scope_key("root_page_id"))
    )
    scoped_questions = questions.select("*", _build_scope_key("root_page_id"))
    return find_nearest(
        scoped_questions,
        _replicate_per_scope(corpus, chunks, page_scopes, scoped_questions),
        k,
        dimension,
        ["document_id"],
    )


def find_nearest_mmr(
    questions: DataFrame,
    corpus: DataFrame,
    k: int,
    dimension: int,
    num_candidates: int = 20,
    relevance_weight: float = 0.5,
) -> DataFrame:
    """Select ``k`` of each question's top ``num_candidates`` hits by maximal marginal relevance.

    A hit's ``gain`` uses ``relevance_weight`` to trade off its score against its maximum similarity
    to any hit already selected (Carbonell and Goldstein, 1998). The search returns ids only, and
    vectors are joined to the final candidates.
    """
    hits = stage(find_nearest(questions, corpus, max(num_candidates, k), dimension))
    candidate_vectors = corpus.join(
        hits.select("chunk_id").distinct(), "chunk_id", "left_semi"
    )
    candidate_list = sort_array(collect_list(struct("chunk_id", "score", "embedding")))

    def rerank(candidate_lists: pa.Array) -> pa.Array:
        blocks = tiles.iter_row_blocks(
            len(candidate_lists), max(num_candidates, k) * dimension
        )
        return pa.concat_arrays(
            [
                _select_by_mmr(candidate_lists[block], k, relevance_weight)
                for block in blocks
            ]
        )

    rerank_udf = arrow_udf(
        rerank, "array<struct<chunk_id: string, score: double, gain: double>>"
    )
    return (
        lookup_join(hits, candidate_vectors, "chunk_id")
        .groupBy("question_id")
        .agg(candidate_list.alias("shortlist"))
        .select(
            "question_id",
            posexplode_outer(rerank_udf("shortlist")).alias("turn", "pick"),
        )
        .select("question_id", (col("turn") + 1).cast("long").alias("rank"), "pick.*")
    )


def compute_chunk_rank(
    questions: DataFrame, corpus: DataFrame, dimension: int
) -> DataFrame:
    """Compute the corpus-wide ``rank`` of each question's target ``chunk_id``, if it exists.

    Avoids a full sort: each tile only counts the chunks that outrank the target.
    """
    target_vectors = corpus.select("chunk_id", col("embedding").alias("own"))
    target_score = tiles.quantize_score_column(
        cosine_similarity(col("embedding"), col("own"))
    )
    valid_questions = questions.filter(is_usable_vector(col("embedding"), dimension))
    targets = stage(
        lookup_join(valid_questions, target_vectors, "chunk_id")
        .withColumn("bar", target_score)
        .drop("own")
    )

    def kernel(asked: pa.Table, candidates: pa.Table) -> dict[str, Any]:
        ids = np.concatenate(
            [side["chunk_id"].to_numpy() for side in (asked, candidates)]
        )
        target_codes, corpus_codes = np.split(
            np.unique(ids, return_inverse=True)[1], [asked.num_rows]
        )
        question_vectors = to_matrix(asked["embedding"])
        corpus_vectors = to_matrix(candidates["embedding"])
        ahead_counts = []
        for block in tiles.iter_row_blocks(len(question_vectors), len(corpus_vectors)):
            margin = tiles.quantize_scores(
                pairwise_cosine_similarity(question_vectors[block], corpus_vectors)
            )
            margin -= asked["bar"].to_numpy()[block, None]
            margin += corpus_codes < target_codes[block, None]
            ahead_counts.append(
                ((margin > 0) & (corpus_codes != target_codes[block, None])).sum(axis=1)
            )
        return {
            "question_id": asked["question_id"],
            "ahead": np.concatenate(ahead_counts),
        }

    schema = (
        StructType([questions.schema["question_id"]]).add("ahead", "long").toNullable()
    )
    merge = tiles.make_merge_aggregator("question_id", ahead="sum")
    counts = _score_corpus(
        targets, corpus, dimension, kernel, merge, schema, asked=["chunk_id", "bar"]
    )
    return counts.groupBy("question_id").agg((F.sum("ahead") + 1).alias("rank"))


def compute_score_histogram(
    questions: DataFrame, corpus: DataFrame, dimension: int
) -> DataFrame:
    """Compute a histogram of each question's scores over the whole corpus, in bins of width 0.1."""
    num_bins = 2 * _BINS_PER_UNIT
    bin_width = int(tiles.SCORE_SCALE) // _BINS_PER_UNIT

    def kernel(asked: pa.Table, candidates: pa.Table) -> dict[str, Any]:
        size = asked.num_rows * num_bins
        chunk_counts = np.zeros(size, np.int64)
        min_scores = np.full(size, np.inf)
        max_scores = np.full(size, -np.inf)
        question_vectors = to_matrix(asked["embedding"])
        corpus_vectors = to_matrix(candidates["embedding"])
        for block in tiles.iter_row_blocks(len(question_vectors), len(corpus_vectors)):
            scores = pairwise_cosine_similarity(question_vectors[block], corpus_vectors)
            rows = np.arange(block.start, block.stop)[:, None]
            bins = tiles.quantize_scores(scores) // bin_width + _BINS_PER_UNIT
            flat_indices = (rows * num_bins + bins.clip(0, num_bins - 1)).ravel()
            np.add.at(chunk_counts, flat_indices, 1)
            np.minimum.at(min_scores, flat_indices, scores.ravel())
            np.maximum.at(max_scores, flat_indices, scores.ravel())
        nonempty_bins = np.flatnonzero(chunk_counts)
        return {
            "question_id": asked["question_id"].take(nonempty_bins // num_bins),
            "band": nonempty_bins % num_bins - _BINS_PER_UNIT,
            "chunks": chunk_counts[nonempty_bins],
            "min_score": min_scores[nonempty_bins],
            "max_score": max_scores[nonempty_bins],
        }

    bin_fields = StructType.fromDDL(
        "band long, chunks long, min_score double, max_score double"
    )
    schema = StructType([questions.schema["question_id"], *bin_fields]).toNullable()
    merge = tiles.make_merge_aggregator(
        "question_id", "band", chunks="sum", min_score="min", max_score="max"
    )
    return (
        _score_corpus(questions, corpus, dimension, kernel, merge, schema)
        .groupBy("question_id", "band")
        .agg(
            F.sum("chunks").alias("chunks"),
            F.min("min_score").alias("min_score"),
            F.max("max_score").alias("max_score"),
        )
    )


def _score_corpus(
    questions: DataFrame,
    corpus: DataFrame,
    dimension: int,
    kernel: tiles.Kernel,
    merge: tiles.Merge,
    schema: StructType,
    carry: Sequence[str] = (),
    asked: Sequence[str] = (),
) -> DataFrame:
    shared_cols = [
        "embedding",
        *({"scope"} & set(questions.columns) & set(corpus.columns)),
    ]
    valid_questions = questions.filter(is_usable_vector(col("embedding"), dimension))
    row_bytes = 8 * dimension + 64
    return tiles.score_in_tiles(
        valid_questions.select("question_id", *asked, *shared_cols),
        corpus.select(*dict.fromkeys(["chunk_id", *carry, *shared_cols])),
        kernel,
        merge,
        schema,
        row_bytes,
        row_bytes,
    )


def _select_by_mmr(
    candidate_lists: pa.Array, k: int, relevance_weight: float
) -> pa.Array:
    """Run MMR on a batch of candidate lists, padding shorter lists with their last candidate."""
    candidates = candidate_lists.flatten()
    sizes = candidate_lists.value_lengths().to_numpy()[:, None]
    positions = np.arange(sizes.max())
    list_indices = np.arange(len(sizes))
    rows = np.cumsum(sizes)[:, None] - sizes + np.minimum(positions, sizes - 1)
    vectors = normalize_rows(to_matrix(candidates.field("embedding")))[rows]
    scores = candidates.field("score").to_numpy()[rows]
    is_available = positions < sizes
    max_similarity = np.zeros(rows.shape)
    selected_rows = []
    gains = []
    for step in range(min(k, len(positions))):
        gain = relevance_weight * scores - (1 - relevance_weight) * max_similarity
        best = np.where(
            is_available, tiles.quantize_scores(gain), np.iinfo(np.int64).min
        ).argmax(axis=1)
        is_available[list_indices, best] = False
        selected_rows.append(rows[list_indices, best])
        gains.append(gain[list_indices, best])
        similarity = np.einsum("qcd,qd->qc", vectors, vectors[list_indices, best])
        max_similarity = np.maximum(max_similarity, similarity) if step else similarity
    is_valid = positions[: len(selected_rows)] < sizes
    selected = candidates.take(np.transpose(selected_rows)[is_valid])
    fields = [
        selected.field("chunk_id"),
        selected.field("score"),
        np.transpose(gains)[is_valid],
    ]
    hits = pa.StructArray.from_arrays(fields, ["chunk_id", "score", "gain"])
    return pa.ListArray.from_arrays(
        np.append(0, is_valid.sum(axis=1).cumsum()).astype(np.int32), hits
    )


def _iter_candidate_scores(
    questions: pa.Table, corpus: pa.Table, k: int, group_starts: np.ndarray | None
) -> Iterator[tiles.ScoreBlock]:
    """Yield exact cosine similarities only for corpus rows that could be in a question's top ``k``.

    A float32 pass, several times cheaper, finds those candidates. It takes the maximum score in
    each of many segments of whole groups. The ``k`` largest maxima are ``k`` distinct hits, so a
    row that scores below all of them by more than the rounding error can be pruned.
    """
    question_vectors = to_matrix(questions["embedding"])
    corpus_vectors = to_matrix(corpus["embedding"])
    questions_f32, corpus_f32 = (
        normalize_rows(side).astype(np.float32)
        for side in (question_vectors, corpus_vectors)
    )
    error_bound = 2 * (question_vectors.shape[1] + 2) * np.finfo(np.float32).eps
    starts = np.arange(len(corpus_vectors)) if group_starts is None else group_starts
    segment_starts = starts[:: max(len(starts) // (_SEGMENTS_PER_HIT * k), 1)]
    for offset in range(0, len(question_vectors), _QUESTION_BATCH_SIZE):
        block = slice(offset, offset + _QUESTION_BATCH_SIZE)
        approx_scores = questions_f32[block] @ corpus_f32.T
        segment_maxima = np.sort(
            np.maximum.reduceat(approx_scores, segment_starts, axis=1), axis=1
        )
        threshold = segment_maxima[:, -k:].min(axis=1, keepdims=True) - error_bound
        rows = np.flatnonzero((approx_scores >= threshold).any(axis=0))
        yield tiles.ScoreBlock(
            rows,
            pairwise_cosine_similarity(question_vectors[block], corpus_vectors[rows]),
        )


def _build_scope_key(*filter_cols: str) -> Column:
    """Encode the filter values as a composite string key, keeping null distinct from any value."""
    parts = (concat_ws(":", length(name), name) for name in filter_cols)
    return concat_ws("|", *parts).alias("scope")


def _replicate_per_scope(
    corpus: DataFrame, chunks: DataFrame, page_scopes: DataFrame, questions: DataFrame
) -> DataFrame:
    """Replicate each vector once per queried scope that its page has in ``page_scopes``.

    Scopes are resolved on ids alone, and the vectors are joined last.
    """
    queried_scopes = lookup_join(
        page_scopes, questions.select("scope").distinct(), "scope", "left_semi"
    )
    chunk_pages = chunks.select("chunk_id", "document_id").distinct()
    return corpus.join(
        lookup_join(chunk_pages, queried_scopes, "document_id"), "chunk_id"
    )
