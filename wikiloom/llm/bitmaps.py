"""Compressed bit-sliced bitmaps that store each key's frequency in each document of a block.

A key has one bitmap, or bit plane, per binary digit of its frequencies. Each bitmap is split into
chunks of 16 documents. Only chunks with a set bit are stored, each as one 32-bit word:

    11 bits: chunk index  |  5 bits: plane index  |  16 bits: document mask
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wikiloom.operators.tiles import find_run_starts

BLOCK_DOCUMENTS = 16 << 11

_WORD_DTYPE = np.dtype("<u4")


class Planes(NamedTuple):
    """Parallel arrays of keys and bitmap words, sorted by key, chunk and plane."""

    keys: np.ndarray
    words: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, slots: np.ndarray, frequencies: np.ndarray
    ) -> "Planes":
        """Build bit planes from the frequency of each (key, document slot) pair. Pairs must be unique."""
        words = (slots >> 4 << 21 | 1 << (slots & 15)).astype(_WORD_DTYPE)
        planes = []
        for plane in range(max(int(frequencies.max(initial=0)).bit_length(), 1)):
            has_bit = (frequencies >> plane & 1).astype(bool)
            planes.append(cls(keys[has_bit], words[has_bit] | plane << 16))
        return union_bitmaps(planes)

    @classmethod
    def unpack(cls, packed: pa.Array) -> "Planes":
        """Deserialize the binary values from ``packed``, using each value's index as its key."""
        binary = packed.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        words = np.frombuffer(data[bounds[0] : bounds[-1]], _WORD_DTYPE)
        return cls(
            np.repeat(np.arange(len(binary)), np.diff(bounds) // _WORD_DTYPE.itemsize),
            words,
        )

    def packed(self) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct keys, and each key's words serialized as one binary value."""
        starts = find_run_starts(self.keys)
        offsets = np.append(starts, len(self.keys)) * _WORD_DTYPE.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.words)]
        return self.keys[starts], pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        )

    def document_counts(self) -> np.ndarray:
        """Return each key's document frequency: the popcount of the union of its planes."""
        chunk_starts = find_run_starts(self.keys << 11 | self.words >> 21)
        popcounts = np.bitwise_count(
            np.bitwise_or.reduceat(self.words, chunk_starts) & 0xFFFF
        )
        return np.add.reduceat(
            popcounts, find_run_starts(self.keys[chunk_starts]), dtype=np.int64
        )

    def occurrence_counts(self) -> np.ndarray:
        """Return each key's total frequency: the sum of its popcounts weighted by ``2 ** plane``."""
        weighted = np.bitwise_count(self.words & 0xFFFF).astype(np.int64) << (
            self.words >> 16 & 31
        )
        return np.add.reduceat(weighted, find_run_starts(self.keys))

    def sums_by_slot(self, scores: np.ndarray) -> np.ndarray:
        """For each row of per-key ``scores``, compute each document's frequency-weighted sum."""
        sums = np.zeros((len(scores), BLOCK_DOCUMENTS), np.int64)
        for bit in range(16):
            indices = np.flatnonzero(self.words & 1 << bit)
            keys = self.keys[indices]
            words = self.words[indices].astype(np.int64)
            for slot_sums, key_scores in zip(sums, scores, strict=True):
                np.add.at(
                    slot_sums,
                    words >> 21 << 4 | bit,
                    key_scores[keys] << (words >> 16 & 31),
                )
        return sums


def union_bitmaps(parts: Sequence[Planes]) -> Planes:
    """Merge bitmaps with a bitwise OR per key and plane."""
    keys, words = map(np.concatenate, zip(*parts, strict=True))
    sort_keys = keys << 16 | words >> 16
    order = np.argsort(sort_keys, kind="stable")
    starts = find_run_starts(sort_keys[order])
    return Planes(keys[order[starts]], np.bitwise_or.reduceat(words[order], starts))
