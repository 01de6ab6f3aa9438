"""Detect and remove documents that overlap with a benchmark, using suffix arrays of the corpus.

Each task splits its documents into shards, builds a suffix array over each shard's words, and looks
up every suffix of every benchmark item by binary search. The corpus is never shuffled. Instead, the
benchmark is broadcast in size-limited blocks, with one pass over the corpus per block.

A word is a run of digits, letters and non-ASCII characters. Only A to Z are lowercased.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wikiloom.llm.arrays import Texts, make_byte_mask, iter_text_slices, sanitize_text
from wikiloom.llm.suffix_array import Matches, SuffixArray
from wikiloom.operators.tiles import find_run_starts
from wikiloom.sources.scratch import stage

_WORD_BYTE_MASK = make_byte_mask(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = (
    "array<struct<item_id: string, words: long, start: long, item_start: long>>"
)
# Per-item overhead in a block, in addition to the item's id and text.
_ITEM_BYTES = 32


class _Words(NamedTuple):
    """Texts encoded as ``vocabulary`` indices. Each starts at a ``bounds`` offset and ends with -1."""

    vocabulary: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Words":
        in_word = np.append(_WORD_BYTE_MASK[texts.data], False)
        is_word_start = in_word & ~np.roll(in_word, 1)
        is_word_start[texts.bounds] = in_word[texts.bounds]
        normalized = texts._replace(data=_LOWERCASE_TABLE[texts.data[in_word[:-1]]])
        vocabulary, word_ids = normalized.cut(
            np.flatnonzero(np.append(is_word_start[in_word], True))
        )
        bounds = np.searchsorted(np.flatnonzero(is_word_start), texts.bounds)
        return cls(
            vocabulary,
            np.insert(word_ids, bounds[1:], -1),
            bounds + np.arange(len(bounds)),
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


class _Block(NamedTuple):
    """A block of benchmark items. For each word, ``widths`` holds the window size of its item."""

    item_ids: pa.Array
    words: _Words
    widths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Block":
        words = _Words.of(Texts.of(items["text"].combine_chunks()))
        lengths = np.diff(words.bounds)
        widths = np.repeat(np.minimum(lengths - 1, window).astype(np.int32), lengths)
        return cls(items["item_id"].combine_chunks(), words, widths)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Find where each document shares ``window`` consecutive words with a benchmark item.

    Each item has an ``item_id`` and a ``text``. Items shorter than ``window`` must match in full.
    In the result, ``n_words`` is the document's word count, ``spans`` lists the matching passages,
    and ``n_hit`` counts the words in them. ``matches`` holds the longest match per item (the first
    on ties), with its length in ``words``, its ``start`` and its ``item_start``. Positions are
    zero-based word offsets, and item ids are cast to strings. A block of items is limited to
    ``block_bytes``, excluding its largest item.

    A null or empty text, in a document or an item, has no words and matches nothing. Long texts are
    not truncated. Every row of ``docs`` produces one output row, even if its id is null or
    duplicated, while benchmark items are deduplicated. Other columns are dropped, and empty input
    produces empty output.
    """
    scanned_df = _scan_documents(
        docs.select("doc_id", "text"), benchmark, window, block_bytes
    )
    n_hit = expr(
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start) AS n_hit"
    )
    return scanned_df.select("row.doc_id", "n_words", n_hit, "spans", "matches")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Return the documents with no ``find_contamination`` matches, preserving all columns."""
    return (
        _scan_documents(docs, benchmark, window, block_bytes)
        .filter(size("spans") == 0)
        .select("row.*")
    )


def summarize_leaked_items(contamination_df: DataFrame) -> DataFrame:
    """Aggregate ``find_contamination`` output into a document count and longest match per item."""
    matches_df = contamination_df.select("doc_id", inline("matches"))
    longest_match = F.min(
        struct((-col("words")).alias("less"), "doc_id", "start", "item_start")
    )
    return (
        matches_df.groupBy("item_id")
        .agg(count("*").alias("documents"), longest_match.alias("longest"))
        .select(
            "item_id", "documents", (-col("longest.less")).alias("words"), "longest.*"
        )
        .drop("less")
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    if min(window, block_bytes) < 1:
        raise ValueError(
            "a window needs at least one word, and a block at least one byte"
        )
    items_df = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    items_df = stage(items_df.distinct())
    num_blocks = _count_blocks(items_df, block_bytes)
    broadcast_block = None
    result_df = docs.select(
        struct("*").alias("row"),
        array().cast(_SPANS_SCHEMA).alias("spans"),
        array().cast(_MATCHES_SCHEMA).alias("matches"),
    )
    for block_index in range(num_blocks):
        if broadcast_block:
            # Materialize the previous pass and free its broadcast, so no process holds two blocks.
            result_df = stage(result_df)
            broadcast_block.destroy()
        block = _Block.of(
            items_df.filter(_block_id(num_blocks) == block_index).toArrow(), window
        )
        broadcast_block = docs.sparkSession.sparkContext.broadcast(block)
        matches = sort_array(concat("matches", "found.matches")).alias("matches")
        result_df = result_df.withColumn("found", _search_block(broadcast_block))
        result_df = result_df.select("row", "found.n_words", "found.spans", matches)
    return result_df


def _count_blocks(items_df: DataFrame, block_bytes: int) -> int:
    item_size = octet_length(concat_ws("", "item_id", "text")) + _ITEM_BYTES
    num_blocks = 1
    while True:
        sizes_df = items_df.groupBy(_block_id(num_blocks)).agg(
            (F.sum(item_size) - F.max(item_size)).alias("size")
        )
        max_size = sizes_df.agg(F.max("size")).first()[0] or 0
        if max_size <= block_bytes:
            return num_blocks
        num_blocks = -(-num_blocks * max_size // block_bytes)


def _block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("item_id", "text"), lit(num_blocks))


def _search_block(broadcast_block: Broadcast) -> Column:
    def search(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results, offset = [], 0
        for shard in iter_text_slices(texts):
            results.append(
                _search_shard(
                    shard,
                    spans.slice(offset, len(shard.strings)),
                    broadcast_block.value,
                )
            )
            offset += len(shard.strings)
        return pa.concat_arrays(results)

    return_schema = f"n_words long, spans {_SPANS_SCHEMA}, matches {_MATCHES_SCHEMA}"
    return arrow_udf(search, return_schema)(sanitize_text("row.text"), "spans")


def _search_shard(texts: Texts, previous_spans: pa.Array, block: _Block) -> pa.Array:
    words = _Words.of(texts)
    num_docs = len(texts.strings)
    # Reserve the lowest symbols as unique document terminators, so matches cannot span documents.
    symbols = words.numbers + np.int32(num_docs)
    symbols[words.bounds[1:] - 1] = np.arange(num_docs)
    symbol_lookup = pc.add(
        pc.index_in(block.words.vocabulary, words.vocabulary), num_docs
    ).fill_null(-1)
    query = np.append(symbol_lookup.to_numpy(), -1)[block.words.numbers]

    coverage_diff = np.zeros(len(symbols) + 1, np.int32)
    offsets = words.bounds[
        np.repeat(np.arange(num_docs), previous_spans.value_lengths())
    ]
    for endpoints, delta in zip(
        previous_spans.flatten().flatten(), (1, -1), strict=True
    ):
        coverage_diff[offsets + endpoints.to_numpy()] += delta
    longest = []
    for matches in SuffixArray(symbols).longest_matches(query, block.widths):
        np.add.at(coverage_diff, matches.start, 1)
        np.subtract.at(coverage_diff, matches.start + matches.length, 1)
        longest = [_longest_match_per_pair([*longest, matches], words, block.words)]

    starts, ends = (
        np.flatnonzero(np.diff(coverage_diff.cumsum() > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )
    spans = _group_by_text(words, starts, start=starts, end=ends)
    ((start, query_start, length),) = longest
    item_indices = block.words.owners(query_start)
    match_fields = {
        "item_id": block.item_ids.take(item_indices),
        "words": length,
        "start": start,
    }
    matches = _group_by_text(
        words,
        start,
        **match_fields,
        item_start=query_start - block.words.bounds[item_indices],
    )
    fields = {"n_words": np.diff(words.bounds) - 1, "spans": spans, "matches": matches}
    return pa.record_batch(fields).to_struct_array()


def _longest_match_per_pair(
    batches: list[Matches], shard: _Words, items: _Words
) -> Matches:
    """Return the longest match for each (document, item) pair, ordered by document."""
    start, query_start, length = map(np.concatenate, zip(*batches, strict=True))
    pair_keys = shard.owners(start) * len(items.bounds) + items.owners(query_start)
    order = np.lexsort((query_start, start, -length, pair_keys))
    selected = order[find_run_starts(pair_keys[order])]
    return Matches(start[selected], query_start[selected], length[selected])


def _group_by_text(shard: _Words, positions: np.ndarray, **fields) -> pa.Array:
    """Group entries into one list per text, making ``start`` and ``end`` relative to that text."""
    text_indices = shard.owners(positions)
    fields |= {
        name: fields[name] - shard.bounds[text_indices]
        for name in {"start", "end"} & {*fields}
    }
    offsets = np.searchsorted(text_indices, np.arange(len(shard.bounds))).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())
