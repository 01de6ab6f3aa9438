"""Vectorized text processing on flat Arrow and NumPy arrays, for use inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Intermediate arrays are several times larger than the input text, so batches are processed in slices.
SLICE_BYTES = 2 * 1024 * 1024
MEMO_ENTRIES = 800_000


class Texts(NamedTuple):
    """A batch of strings and their contiguous UTF-8 buffer. Text ``i`` starts at ``bounds[i]``."""

    strings: pa.LargeStringArray
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        strings = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(strings, content, bounds - bounds[0])

    def cut(self, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split at byte offsets and return the distinct substrings and each piece's index into them."""
        buffers = pa.py_buffer(offsets.astype(np.int64, copy=False)), pa.py_buffer(
            self.data
        )
        return distinct(pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers))


class StringCache:
    """Memoize ``compute`` per string. Eviction affects performance but never results.

    Entries are stored in two Arrow arrays, which use a fraction of the memory of a ``dict``.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable], return_type: pa.DataType
    ):
        self._compute = compute
        self._keys = pa.array([], pa.large_string())
        self._values = pa.array([], return_type)

    def __call__(self, strings: pa.Array) -> pa.Array:
        """Return the value for each string, computing cache misses. The strings must be distinct."""
        if len(self._keys) > MEMO_ENTRIES:
            # Evict the newest entries, since the strings seen first tend to be the most frequent.
            retained = slice(MEMO_ENTRIES * 3 // 4)
            self._keys, self._values = self._keys[retained], self._values[retained]
        input_indices = pc.index_in(self._keys, strings)
        cache_indices = np.full(len(strings), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = strings.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(len(misses))
        computed = pa.array(self._compute(misses.to_pylist()), self._values.type)
        self._keys = pa.concat_arrays([self._keys, misses])
        self._values = pa.concat_arrays([self._values, computed])
        return self._values.take(cache_indices)


def iter_text_slices(column: pa.Array) -> Iterator[Texts]:
    """Yield texts in order, in slices of about ``SLICE_BYTES``. A larger text gets its own slice."""
    texts = Texts.of(column)
    start = 0
    while start < len(column):
        max_end = (
            np.searchsorted(texts.bounds, texts.bounds[start] + SLICE_BYTES, "right")
            - 1
        )
        end = max(start + 1, int(max_end))
        yield Texts.of(texts.strings[start:end])
        start = end


def sanitize_text(text: Column | str) -> Column:
    """Convert null to an empty string and replace invalid UTF-8 sequences."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_text_udf(
    function: Callable[[Texts], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``function`` to a sanitized text column as an Arrow UDF, producing one value per text."""

    def apply_to_slices(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(texts) for texts in iter_text_slices(column)])

    return arrow_udf(apply_to_slices, return_type)(sanitize_text(text))


def distinct(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each input's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def make_byte_mask(members: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` between each pair of consecutive ``bounds``."""
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the integers in each ``[start, end)`` range, and the range index of each integer."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        np.arange(len(range_indices)) + (ends - lengths.cumsum())[range_indices],
        range_indices,
    )
