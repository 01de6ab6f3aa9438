"""Suffix array over one corpus shard, with vectorised search for the suffixes of query texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wikiloom.llm.arrays import expand_ranges

# Approximate number of occurrences per batch when enumerating matches.
_OCCURRENCES_AT_ONCE = 2_000_000


class Matches(NamedTuple):
    """Matches of ``length`` symbols, at offset ``start`` in the shard and ``asked`` in the query."""

    start: np.ndarray
    asked: np.ndarray
    length: np.ndarray


class SuffixArray:
    """Suffix array over non-negative integer ``symbols``. Each text must end with a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def search(self, query: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return query offsets whose next ``widths`` symbols occur in the shard, with ``order`` ranges.

        Each query text ends with -1, which also represents symbols missing from the shard.
        The range of each suffix is narrowed by binary search, one symbol at a time.
        """
        query_pos, depth = np.arange(len(query)), 0
        low = np.zeros(len(query), np.int64)
        high = np.full(len(query), len(self.order))
        results = [(query_pos[:0],) * 3]
        while len(query_pos):
            low = self._first_reaching(query[query_pos + depth], depth, low, high)
            high = self._first_reaching(query[query_pos + depth] + 1, depth, low, high)
            depth += 1
            done = (low < high) & (widths[query_pos] == depth)
            active = low < high
            results.append((query_pos[done], low[done], high[done]))
            query_pos = query_pos[active ^ done]
            low = low[active ^ done]
            high = high[active ^ done]
        query_pos, low, high = map(np.concatenate, zip(*results, strict=True))
        sort_order = np.argsort(query_pos)
        return query_pos[sort_order], low[sort_order], high[sort_order]

    def longest_matches(
        self, query: np.ndarray, widths: np.ndarray
    ) -> Iterator[Matches]:
        """Yield all maximal exact matches that are at least as long as their text's window width.

        A match is a chain of windows along one diagonal. Only its first and last windows are
        materialised, so the cost of a long or periodic passage is bounded by its length.
        """
        query_pos, low, high = self.search(query, widths)
        # A chain never crosses a gap between matched windows, so batches can be split at gaps.
        gaps = np.flatnonzero(np.diff(query_pos) > 1) + 1
        batch_ids = np.cumsum(high - low)[gaps - 1] // _OCCURRENCES_AT_ONCE
        split_points = gaps[np.diff(batch_ids, prepend=0) > 0]
        for batch in zip(
            *(np.split(array, split_points) for array in (query_pos, low, high)),
            strict=True,
        ):
            width = widths[batch[0]]
            start, first_window = self._chain_ends(
                query, *batch, width, -np.ones_like(width)
            )
            _, last_window = self._chain_ends(query, *batch, width, width)
            yield Matches(
                start, first_window, last_window - first_window + widths[last_window]
            )

    def _first_reaching(self, targets, depth: int, low, high) -> np.ndarray:
        """Return the lower bound in each range: the first suffix with symbol at ``depth`` >= target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero((low < high) & (targets > 0))
        while len(active):
            middle = (low[active] + high[active]) // 2
            below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[below]], high[active[~below]] = middle[below] + 1, middle[~below]
            active = active[low[active] < high[active]]
        return low

    def _chain_ends(
        self, query, asked, low, high, width, offset
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return window occurrences where shard and query differ at ``offset``, sorted by diagonal."""
        _, unique_indices, window_ids = np.unique(
            low * (width.max(initial=0) + 1) + width, True, True
        )
        positions, range_ids = expand_ranges(low[unique_indices], high[unique_indices])
        starts = self.order[positions]
        stride = int(max(self.symbols.max(), query.max(initial=0))) + 2
        keys = (
            range_ids * stride
            + self.symbols[starts + offset[unique_indices][range_ids]]
            + 1
        )
        key_order = np.argsort(keys)
        query_keys = window_ids * stride + query[asked + offset] + 1
        bounds = np.searchsorted(
            keys[key_order],
            [
                window_ids * stride,
                query_keys + 1,
                query_keys,
                (window_ids + 1) * stride,
            ],
        )
        positions, query_indices = expand_ranges(bounds[:2].ravel(), bounds[2:].ravel())
        starts = starts[key_order[positions]]
        asked = np.tile(asked, 2)[query_indices]
        diagonal_order = np.lexsort((asked, starts - asked))
        return starts[diagonal_order], asked[diagonal_order]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993), re-sorting only ties each round."""
    num_symbols = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    keys = np.zeros(num_symbols, np.int64)
    depth = min(63 // symbol_bits, num_symbols)
    for offset in range(depth):
        keys <<= symbol_bits
        keys[: num_symbols - offset] |= symbols[offset:]
    tied, order, ranks = (np.arange(num_symbols, dtype=np.int32) for _ in range(3))
    while len(tied):
        key_order = np.argsort(keys)
        order[tied], keys = order[tied][key_order], keys[key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[order[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = (
            ranks[order[tied]].astype(np.int64) * num_symbols
            + ranks[order[tied] + depth]
        )
        depth *= 2
    return order
