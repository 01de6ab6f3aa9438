"""Keyword search for exact terms, such as names and ticket numbers, that vector search can miss."""

from collections.abc import Iterator, Mapping
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, log, size, when
from pyspark.sql.types import StructType

from wikiloom.functions.text import (
    distinct_terms,
    split_terms,
    normalize_search_text,
    prepend_title,
)
from wikiloom.operators import tiles
from wikiloom.operators.relational import lookup_join, top_n_per_key
from wikiloom.sources.scratch import stage

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75
# Standard rank constant for reciprocal rank fusion (Cormack et al., 2009).
_RRF_K = 60

_QUESTION_TERM_BYTES = 64
_CHUNK_TERMS_BYTES = 2048


def bm25_search(questions: DataFrame, chunks: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` chunks per question by BM25, among those with a matching term.

    Joining questions to chunks on term would be close to a cross join because of stop words such
    as "the". Instead, Spark only computes term statistics, and scores are summed in tiles.
    """
    corpus_stats = Observation()
    corpus = stage(
        chunks.select("chunk_id", prepend_title().alias("text"))
        .distinct()
        .select("chunk_id", normalize_search_text(col("text")).alias("terms"))
        .withColumn("length", size(split_terms("terms")))
        .observe(
            corpus_stats, count("*").alias("chunks"), avg("length").alias("length")
        )
    )
    weighted_terms = _idf_weighted_terms(questions, corpus, corpus_stats.get["chunks"])
    kernel = partial(_top_k_matches, k=k, mean_length=corpus_stats.get["length"])
    id_schema = StructType([questions.schema["question_id"], corpus.schema["chunk_id"]])
    schema = id_schema.add("score", "double").toNullable()
    merge = partial(tiles.keep_best, k=k)
    hits = tiles.score_in_tiles(
        weighted_terms,
        corpus,
        kernel,
        merge,
        schema,
        _QUESTION_TERM_BYTES,
        _CHUNK_TERMS_BYTES,
    )
    ranked = top_n_per_key(
        hits.filter(col("score") > 0), ["question_id"], tiles.hit_sort_order(), k
    )
    return ranked.select("question_id", "rank", "chunk_id", "score")


def fuse_rankings(rankings: Mapping[str, DataFrame], k: int) -> DataFrame:
    """Merge named rankings by reciprocal rank fusion, keeping each input rank as ``NAME_rank``."""
    tagged = [
        hits.select("question_id", "chunk_id", "rank", lit(name).alias("by"))
        for name, hits in rankings.items()
    ]
    rank = col("rank")
    rank_columns = {
        f"{name}_rank": F.max(when(col("by") == name, rank)) for name in rankings
    }
    fused = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("question_id", "chunk_id")
        .agg(
            F.sum(1.0 / (_RRF_K + rank)).alias("score"),
            *(column.alias(name) for name, column in rank_columns.items()),
        )
    )
    ranked = top_n_per_key(fused, ["question_id"], tiles.hit_sort_order(), k)
    return ranked.select("question_id", "rank", "chunk_id", "score", *rank_columns)


def _idf_weighted_terms(
    questions: DataFrame, corpus: DataFrame, chunk_count: int
) -> DataFrame:
    """Return each question's distinct terms that occur in the corpus, with their IDF weights."""
    terms = explode(distinct_terms(normalize_search_text(col("question"))))
    # Staging tells Spark how few query terms there are, so they filter the scan before aggregation.
    query_terms = stage(questions.select("question_id", terms.alias("term")))
    occurrences = corpus.select(explode(distinct_terms("terms")).alias("term"))
    doc_freq = count("*")
    weights = (
        lookup_join(
            occurrences, query_terms.select("term").distinct(), "term", "left_semi"
        )
        .groupBy("term")
        .agg(log(1 + (chunk_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("weight"))
    )
    return lookup_join(query_terms, weights, "term")


def _top_k_matches(
    asked: pa.Table, corpus: pa.Table, k: int, mean_length: float
) -> dict[str, Any]:
    # Sort by term so floating-point sums are deterministic across tiles.
    asked, offsets = tiles.sort_into_runs(asked.sort_by("term"), "question_id")
    terms = asked["term"].combine_chunks().dictionary_encode()
    postings = _build_postings(corpus, terms.dictionary, mean_length)
    term_lists = np.split(terms.indices.to_numpy(), offsets[1:])
    weight_lists = np.split(asked["weight"].to_numpy(), offsets[1:])

    def score_question(index: int) -> np.ndarray:
        scores = np.zeros(corpus.num_rows)
        for term_id, idf in zip(term_lists[index], weight_lists[index], strict=True):
            row_indices, tf_weights = postings[term_id]
            scores[row_indices] += idf * tf_weights
        # Even the lowest-scoring match must rank above a chunk with no matching terms.
        return np.where(scores > 0, scores, -1.0)

    def iter_score_blocks() -> Iterator[tiles.ScoreBlock]:
        for block in tiles.iter_row_blocks(len(offsets), corpus.num_rows):
            scores = np.array(
                [score_question(index) for index in range(block.start, block.stop)]
            )
            yield tiles.ScoreBlock(np.arange(corpus.num_rows), scores)

    question_ids = asked["question_id"].take(offsets)
    return tiles.select_top_k_hits(
        question_ids, corpus.select(["chunk_id"]), iter_score_blocks(), k
    )


def _build_postings(
    corpus: pa.Table, vocabulary: pa.Array, mean_length: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build each vocabulary term's posting list: row indices and BM25 term frequency weights."""
    chunk_count = corpus.num_rows
    chunk_terms = pc.ascii_split_whitespace(corpus["terms"].combine_chunks())
    vocab_indices = pc.index_in(pc.list_flatten(chunk_terms), vocabulary)
    chunk_indices = (
        pc.list_parent_indices(chunk_terms).filter(vocab_indices.is_valid()).to_numpy()
    )
    pair_keys = (
        vocab_indices.drop_null().to_numpy().astype(np.int64) * chunk_count
        + chunk_indices
    )
    unique_keys, term_freqs = np.unique(pair_keys, return_counts=True)
    term_ids, row_indices = np.divmod(unique_keys, chunk_count)
    relative_length = corpus["length"].to_numpy()[row_indices] / mean_length
    length_norm = _BM25_K1 * (1 - _BM25_B + _BM25_B * relative_length)
    tf_weights = (_BM25_K1 + 1) * term_freqs / (term_freqs + length_norm)
    bounds = np.searchsorted(term_ids, np.arange(1, len(vocabulary)))
    return list(
        zip(np.split(row_indices, bounds), np.split(tf_weights, bounds), strict=True)
    )
