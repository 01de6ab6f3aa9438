"""Pack tokenized documents into as few fixed-length training sequences as possible."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    raise_error,
    struct,
    when,
    xxhash64,
)

from wikiloom.llm.arrays import iter_text_slices, sanitize_text
from wikiloom.llm.packing_plan import Layout, plan_layouts
from wikiloom.llm.rows import with_rank
from wikiloom.llm.token_ids import Vocabulary, ids_to_binary_array
from wikiloom.sources.inputs import create_local_df
from wikiloom.sources.scratch import stage

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_SLOTS_SCHEMA = """
    length long, first_rank long, ranks long, each long, first_sequence long, first_offset long
"""


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for packing sequences of at most ``capacity`` tokens.

    Increasing ``groups`` gives denser packing at the cost of longer planning time.
    """

    capacity: int = 2048
    groups: int = 512
    large_share: float = 1 / 3

    def __post_init__(self):
        if self.capacity < 1 or self.groups < 1 or not 0 < self.large_share <= 1:
            raise ValueError(
                "capacity and groups must be positive, and large_share in (0, 1]"
            )


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, settings: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents and split them into pieces that fit in a sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` for each piece. Every
    document ends with an end-of-document token, so null or empty text yields one token. Only
    documents longer than a sequence are split; all pieces but the first are then full length.

    Duplicate rows and null IDs each produce their own pieces, other columns are ignored, and empty
    input produces empty output.
    """
    capacity = settings.capacity

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"]):
                token_ids, doc_offsets = vocabulary.encode(texts)
                piece_counts = -(-np.diff(doc_offsets) // capacity)
                doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
                piece_indices = (
                    np.arange(len(doc_indices))
                    - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
                )
                piece_offsets = np.append(
                    0,
                    doc_offsets[doc_indices + 1]
                    - (piece_counts[doc_indices] - 1 - piece_indices) * capacity,
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_offset + doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                        "length": np.diff(piece_offsets),
                        "token_ids": ids_to_binary_array(token_ids, piece_offsets),
                    }
                )
                row_offset += len(piece_counts)

    texts_df = docs.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts_df.mapInArrow(split_batches, _PIECES_SCHEMA)


def pack_pieces(
    pieces_df: DataFrame, settings: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    ``pieces_df`` must have ``doc_id``, ``piece`` and ``length``; other columns are passed through.
    Duplicate rows are packed separately. The plan is built from a histogram of lengths with at most
    ``capacity`` entries. It has at most a few layouts per length and is broadcast. Each piece is
    matched to a slot by its rank among pieces of the same length, ordered by a hash of its ID.
    """
    pieces_df = stage(pieces_df.select("length", struct("*").alias("carried")))
    length_counts = dict(
        pieces_df.groupBy(_validate_length(settings.capacity)).count().collect()
    )
    layouts = plan_layouts(
        length_counts, settings.capacity, settings.groups, settings.large_share
    )
    slots_df = create_local_df(
        pieces_df.sparkSession, list(_iter_slots(layouts)), _SLOTS_SCHEMA
    )
    key_cols = ["carried.doc_id", "carried.piece"]
    ranked_df = with_rank(
        pieces_df, col("length"), [xxhash64(*key_cols), *key_cols], "rank"
    )
    relative_rank = col("rank") - col("first_rank")
    placement_cols = {
        "sequence_id": col("first_sequence")
        + call_function("div", relative_rank, col("each")),
        "offset": col("first_offset") + relative_rank % col("each") * col("length"),
    }
    output_struct = col("carried")
    for name, value in placement_cols.items():
        output_struct = output_struct.withField(name, value)
    return (
        ranked_df.join(broadcast(slots_df), "length")
        .filter((relative_rank >= 0) & (relative_rank < col("ranks")))
        .select(output_struct.alias("placed"))
        .select("placed.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return concatenated ``token_ids``, piece ``doc_ids`` and ``lengths`` per ``sequence_id``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    concatenated_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _validate_length(capacity: int) -> Column:
    length_error = raise_error(f"every piece needs a length from 1 to {capacity}")
    return when(col("length").between(1, capacity), col("length")).otherwise(
        length_error
    )


def _iter_slots(layouts: list[Layout]) -> Iterator[dict]:
    """Yield one slot per run of each layout, with the range of piece ranks assigned to it."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, pieces_per_sequence in layout.runs:
            first_rank = next_rank.get(length, 0)
            yield {
                "length": length,
                "first_rank": first_rank,
                "ranks": pieces_per_sequence * layout.sequences,
                "each": pieces_per_sequence,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            next_rank[length] = first_rank + pieces_per_sequence * layout.sequences
            offset += length * pieces_per_sequence
        first_sequence += layout.sequences
