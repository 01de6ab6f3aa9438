"""Align two tokenizations of a corpus, to transfer labels or logits from one model to another.

Each text is split into groups at the byte offsets where both tokenizers end a token. Within a
group, any two tokens with overlapping byte ranges form a link. Links are never materialized as
rows. Instead, a task builds an inverted index per block of documents, with compressed document
bitmaps for each token ID pair. Popcounts of the bitmaps give the corpus-wide counts, and the same
bitmaps then map those counts back to the documents, so each text is tokenized once and never
shuffled. Even the most frequent pair has only one row per block, which limits skew.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, when, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wikiloom.llm.arrays import Texts, segment_sums, iter_text_slices, sanitize_text
from wikiloom.llm.bitmaps import BLOCK_DOCUMENTS, Planes, union_bitmaps
from wikiloom.llm.tokenizer_pair import EncodedPair, TokenizerPair
from wikiloom.operators.relational import lookup_join, repartition_across_cores
from wikiloom.operators.tiles import find_run_starts
from wikiloom.sources.scratch import stage

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

# Each index row is either a document (non-null slot) or a posting (null slot).
_INDEX_SCHEMA = f"""
    block long, slot long, {" long, ".join(COUNT_COLUMNS)} long, groups string,
    a long, b long, documents long, links long, planes binary
"""
_SCORES_SCHEMA = "block long, slot long, n_best long, count_sum long"


class Alignment(NamedTuple):
    """Per-document and per-pair results of a token alignment.

    ``documents`` has one row per document, with the ``COUNT_COLUMNS``, ``groups``, ``n_best`` (the
    number of links whose pair ``is_best``) and ``count_sum`` (the sum, over its links, of each
    pair's corpus-wide link count).

    ``pairs`` has one row per linked pair of token IDs ``a`` and ``b``, with its ``documents`` and
    ``links`` counts. ``is_best`` is true if no pair with the same ``b`` has more links.
    """

    documents: DataFrame
    pairs: DataFrame


class _AlignedBatch(NamedTuple):
    """Alignment results for a batch of texts.

    Each posting packs a token ID pair and a text index into one integer. ``times`` holds the
    frequency of each posting.
    """

    counts: np.ndarray
    groups: pa.Array
    postings: np.ndarray
    times: np.ndarray


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
    block_bytes: int = 16 * 1024 * 1024,
) -> Alignment:
    """Align each text, prefixed with a space, and count links across the corpus.

    ``groups`` is serialized as ``a1,a2|b1;a3|b2,b3`` and is about three times the size of the text.
    Only the result of applying ``keep_groups`` to it is stored. Each index block covers about
    ``block_bytes`` of text.

    A text gets zero counts and empty groups if it is null, is empty, or does not round-trip through
    both tokenizers. Long texts are aligned in full, in parts of bounded size. Each row is one
    document, even if its ID is null or duplicated. Extra columns are dropped, and empty input
    produces empty output.
    """
    text = sanitize_text("text")
    prefixed = docs.select(
        "doc_id", when(text != "", concat(lit(" "), text)).alias("text")
    )
    schema = StructType(
        [prefixed.schema["doc_id"], *StructType.fromDDL(_INDEX_SCHEMA)]
    ).toNullable()
    build_index = partial(
        _build_index, tokenizers, block_bytes, to_arrow_schema(schema)
    )
    raw_index = prefixed.mapInArrow(build_index, schema)
    index = stage(raw_index.withColumn("groups", keep_groups(col("groups"))))
    postings = index.where(isnull("slot"))
    pairs = stage(
        postings.groupBy("a", "b")
        .agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
        .withColumn(
            "is_best", col("links") == F.max("links").over(Window.partitionBy("b"))
        )
    )
    # Join the counts to the posting keys only, so that the bitmaps are shuffled just once.
    pair_counts = lookup_join(
        postings.select("block", "a", "b"), pairs.drop("documents"), ["a", "b"]
    )
    bitmaps, counts = (
        repartition_across_cores(df.toDF(*df.columns), "block").groupBy("block")
        for df in (postings.select("block", "a", "b", "planes"), pair_counts)
    )
    scores = bitmaps.cogroup(counts).applyInArrow(_score_block, _SCORES_SCHEMA)
    documents = index.where(isnotnull("slot")).join(scores, ["block", "slot"], "left")
    score_cols = (zeroifnull(name).alias(name) for name in ("n_best", "count_sum"))
    return Alignment(
        documents.select("doc_id", *COUNT_COLUMNS, *score_cols, "groups"), pairs
    )


def _build_index(
    tokenizers: TokenizerPair,
    block_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block_id, n_docs, n_bytes, fragments = (
        TaskContext.get().partitionId() << 32,
        0,
        0,
        [],
    )

    def make_batch(n_rows: int, **columns) -> pa.RecordBatch:
        columns["block"] = np.full(n_rows, block_id)
        all_columns = {
            f.name: columns.get(f.name, pa.nulls(n_rows, f.type)) for f in schema
        }
        return pa.record_batch(all_columns).cast(schema)

    def build_postings() -> pa.RecordBatch:
        planes = union_bitmaps(fragments)
        pairs, packed = planes.packed()
        a, b = np.divmod(pairs, tokenizers.sizes()[1])
        counts = {
            "documents": planes.document_counts(),
            "links": planes.occurrence_counts(),
        }
        return make_batch(len(pairs), a=a, b=b, planes=packed, **counts)

    for ids, texts in _iter_slices_with_ids(batches):
        if n_docs + len(ids) > BLOCK_DOCUMENTS or n_bytes >= block_bytes:
            yield build_postings()
            block_id, n_docs, n_bytes, fragments = block_id + 1, 0, 0, []
        aligned = _align_texts(tokenizers, texts)
        pairs, doc_indices = np.divmod(aligned.postings, BLOCK_DOCUMENTS)
        fragments.append(Planes.of(pairs, n_docs + doc_indices, aligned.times))
        doc_columns = dict(
            zip(COUNT_COLUMNS, aligned.counts, strict=True), groups=aligned.groups
        )
        yield make_batch(
            len(ids), doc_id=ids, slot=n_docs + np.arange(len(ids)), **doc_columns
        )
        n_docs = n_docs + len(ids)
        n_bytes = n_bytes + len(texts.data)
    if fragments:
        yield build_postings()


def _iter_slices_with_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, Texts]]:
    for batch in batches:
        offset = 0
        while offset < len(batch):
            for texts in iter_text_slices(batch["text"].slice(offset, BLOCK_DOCUMENTS)):
                yield batch["doc_id"].slice(offset, len(texts.strings)), texts
                offset += len(texts.strings)


def _align_texts(tokenizers: TokenizerPair, texts: Texts) -> _AlignedBatch:
    parts = []
    for encoded in tokenizers.encode(texts):
        if len(texts.strings) == 1 and not encoded.faithful[0]:
            return _align_texts(tokenizers, Texts.of(pa.array([""])))
        parts.append(_align_part(encoded, tokenizers.sizes()))
    if len(parts) == 1:
        return parts[0]
    counts, groups, postings, frequencies = zip(*parts, strict=True)
    postings, inverse = np.unique(np.concatenate(postings), return_inverse=True)
    frequencies = np.bincount(inverse, np.concatenate(frequencies)).astype(np.int64)
    joined_groups = pc.binary_join_element_wise(
        *groups, pa.scalar(";", pa.large_string())
    )
    return _AlignedBatch(sum(counts), joined_groups, postings, frequencies)


def _align_part(encoded: EncodedPair, vocab_sizes: tuple[int, int]) -> _AlignedBatch:
    """Split the bytes at the token boundaries of both tokenizers. Each resulting span is one link."""
    a, b, _ = encoded
    end_flags = np.zeros(a.ends.max(initial=0) + 1, np.uint8)
    end_flags[a.ends] = 1
    end_flags[b.ends] += 2
    link_ends = np.flatnonzero(end_flags)
    link_flags = end_flags[link_ends]
    a_idx, b_idx = (
        ends.cumsum(dtype=np.int64) - ends for ends in (link_flags & 1, link_flags >> 1)
    )
    link_bounds = np.searchsorted(a_idx, a.bounds)
    n_links = np.diff(link_bounds)
    is_group_end = link_flags == 3
    counts = np.array(
        [
            np.diff(a.bounds),
            np.diff(b.bounds),
            segment_sums(is_group_end, link_bounds),
            n_links,
        ]
    )

    postings = (
        a.ids[a_idx].astype(np.int64) * vocab_sizes[1] + b.ids[b_idx]
    ) * BLOCK_DOCUMENTS
    postings += np.repeat(np.arange(len(n_links)), n_links)
    postings.sort()
    starts = find_run_starts(postings)
    groups = _format_groups(
        encoded, a_idx[is_group_end] + 1, b_idx[is_group_end] + 1, max(vocab_sizes)
    )
    return _AlignedBatch(
        counts, groups, postings[starts], np.diff(starts, append=len(postings))
    )


def _format_groups(
    encoded: EncodedPair, a_ends: np.ndarray, b_ends: np.ndarray, ids: int
) -> pa.Array:
    """Serialize each text's groups, given the cumulative token counts at the end of each group."""
    a, b, _ = encoded
    run_lengths = np.diff(np.column_stack([a_ends, b_ends]), axis=0, prepend=0).ravel()
    is_b = np.repeat(np.tile([False, True], len(a_ends)), run_lengths)
    lookup_idx = np.empty(len(is_b), np.int32)
    lookup_idx[~is_b], lookup_idx[is_b] = 4 * a.ids, 4 * b.ids
    last_in_run = run_lengths.cumsum() - 1
    bounds = a.bounds + b.bounds
    lookup_idx[last_in_run[::2]] += 1
    lookup_idx[last_in_run[1::2]] += 2
    lookup_idx[bounds[bounds > 0] - 1] |= 3
    _, offsets, data = _format_token_ids(ids).take(lookup_idx).buffers()
    starts = np.frombuffer(offsets, np.int64, len(lookup_idx) + 1)[bounds]
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(starts), data)


@lru_cache(maxsize=1)
def _format_token_ids(ids: int) -> pa.Array:
    """Build a lookup table of every token ID in decimal, with each of the four possible suffixes."""
    id_strings = [
        f"{token_id}{suffix}"
        for token_id in range(ids)
        for suffix in (",", "|", ";", "")
    ]
    return pa.array(id_strings, pa.large_string())


def _score_block(bitmaps: pa.Table, counts: pa.Table) -> pa.Table:
    """Score the documents in a block. Both inputs have one row per token ID pair in the block."""
    sort_keys = [("a", "ascending"), ("b", "ascending")]
    planes = bitmaps.sort_by(sort_keys)["planes"].combine_chunks()
    counts = counts.sort_by(sort_keys)
    scores = np.array(
        [counts["is_best"].to_numpy(), counts["links"].to_numpy()], np.int64
    )
    n_best, count_sum = Planes.unpack(planes).sums_by_slot(scores)
    slots = np.flatnonzero(count_sum)
    block_ids = pa.repeat(bitmaps["block"][0], len(slots))
    return pa.table(
        [block_ids, slots, n_best[slots], count_sum[slots]], _SCORES_SCHEMA.split()[::2]
    )
