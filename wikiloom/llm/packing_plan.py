"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) on a length histogram.

Identically packed sequences are stored as one ``Layout`` with a count. Plan size and planning time
therefore depend on the capacity rather than on the number of pieces.
"""

import bisect
import logging
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

logger = logging.getLogger(__name__)

_TOLERANCE = 1e-7
_PIVOTS_PER_SIZE = 50


class Layout(NamedTuple):
    """A packing pattern shared by ``sequences`` sequences, as runs of (length, piece count)."""

    free: int
    sequences: int
    runs: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, num_pieces: int, num_sequences: int) -> "Layout":
        return Layout(
            self.free - length * num_pieces,
            num_sequences,
            (*self.runs, (length, num_pieces)),
        )


class _LengthGroup:
    """Pieces of similar length, longest first, all rounded up to the longest for packing."""

    def __init__(self, size: int):
        self.size = size
        self.remaining = 0
        self._runs: deque[tuple[int, int]] = deque()

    def add(self, length: int, num_pieces: int) -> None:
        self._runs.append((length, num_pieces))
        self.remaining += num_pieces

    def take(self, num_needed: int) -> Iterator[tuple[int, int]]:
        self.remaining -= num_needed
        while num_needed:
            length, num_pieces = self._runs.popleft()
            if num_pieces > num_needed:
                self._runs.appendleft((length, num_pieces - num_needed))
            num_taken = min(num_pieces, num_needed)
            num_needed -= num_taken
            yield length, num_taken


def plan_layouts(
    length_counts: Mapping[int, int], capacity: int, num_groups: int, large_share: float
) -> list[Layout]:
    """Compute layouts that hold exactly ``length_counts[length]`` pieces of each length.

    Pieces longer than ``large_share`` of the capacity are split into ``num_groups`` groups of equal
    cardinality and rounded up to their group's longest length. A linear program chooses how to
    combine these few sizes, and the actual pieces then replace the rounded ones. Small pieces, and
    any left over from rounding the LP solution, are placed by best-fit decreasing.

    One long piece can round up a whole group of short ones, leaving their sequences half empty. The
    emptiest sequences are therefore repacked with the small pieces if that reduces the total count.
    """
    large_counts = {
        n: count
        for n, count in length_counts.items()
        if large_share * capacity < n < capacity
    }
    remaining_counts = Counter(
        {
            length: count
            for length, count in length_counts.items()
            if length not in large_counts
        }
    )
    groups = _build_linear_groups(large_counts, num_groups)
    layouts = []
    for pattern, pattern_count in _solve_cutting_stock(groups, capacity):
        group_counts = [
            (group, int(count))
            for group, count in zip(groups, pattern, strict=True)
            if count
        ]
        if num_sequences := min(
            pattern_count, *(group.remaining // count for group, count in group_counts)
        ):
            layouts += _fill_layouts(group_counts, Layout(capacity, num_sequences))
    for group in groups:
        for length, num_pieces in group.take(group.remaining):
            remaining_counts[length] += num_pieces
    lower_bound = -(
        -sum(length * count for length, count in length_counts.items()) // capacity
    )
    best_plan = None
    for max_free in (
        *(capacity >> shift for shift in range(capacity.bit_length() + 1)),
        -1,
    ):
        plan = _repack_layouts(layouts, remaining_counts, capacity, max_free)
        if best_plan is None or _count_sequences(plan) < _count_sequences(best_plan):
            best_plan = plan
        if _count_sequences(best_plan) == lower_bound:
            break
    return best_plan


def best_fit_decreasing(
    layouts: list[Layout], length_counts: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Place each piece, longest first, in the fullest sequence it fits in, or else a new one."""
    layouts = sorted(layouts)
    for length, num_pieces in sorted(length_counts.items(), reverse=True):
        while num_pieces:
            index = bisect.bisect_left(layouts, (length,))
            fits_existing = index < len(layouts)
            target = (
                layouts.pop(index) if fits_existing else Layout(capacity, num_pieces)
            )
            pieces_per_sequence = min(target.free // length, num_pieces)
            num_filled = min(target.sequences, num_pieces // pieces_per_sequence)
            bisect.insort(
                layouts, target.adding(length, pieces_per_sequence, num_filled)
            )
            if fits_existing and num_filled < target.sequences:
                bisect.insort(
                    layouts, target._replace(sequences=target.sequences - num_filled)
                )
            num_pieces -= pieces_per_sequence * num_filled
    return layouts


def _repack_layouts(
    layouts: list[Layout], remaining_counts: Counter, capacity: int, max_free: int
) -> list[Layout]:
    """Unpack layouts with over ``max_free`` free space and repack with ``remaining_counts``."""
    unpacked_counts = remaining_counts.copy()
    for layout in (layout for layout in layouts if layout.free > max_free):
        for length, num_pieces in layout.runs:
            unpacked_counts[length] += num_pieces * layout.sequences
    return best_fit_decreasing(
        [layout for layout in layouts if layout.free <= max_free],
        unpacked_counts,
        capacity,
    )


def _count_sequences(layouts: list[Layout]) -> int:
    return sum(layout.sequences for layout in layouts)


def _build_linear_groups(
    length_counts: Mapping[int, int], num_groups: int
) -> list[_LengthGroup]:
    """Build equal-cardinality groups, longest first, merging those that round to the same size."""
    cardinality = -(-sum(length_counts.values()) // num_groups)
    groups, free_slots = [], 0
    for length, num_pieces in sorted(length_counts.items(), reverse=True):
        if num_to_fill := min(free_slots, num_pieces):
            groups[-1].add(length, num_to_fill)
        if num_pieces > free_slots:
            groups.append(_LengthGroup(length))
            groups[-1].add(length, num_pieces - free_slots)
        free_slots = (free_slots - num_pieces) % cardinality
    return groups


def _solve_cutting_stock(
    groups: list[_LengthGroup], capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return each pattern (pieces per group in one sequence) with its count, rounded down.

    Uses the simplex method with knapsack-based column generation (Gilmore and Gomory, 1961). Every
    iteration is a feasible packing, so hitting the iteration limit can only reduce density.
    """
    if not groups:
        return []
    sizes = np.array([group.size for group in groups])
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    pattern_counts = basis_inverse @ np.array(
        [group.remaining for group in groups], float
    )
    knapsack = _KnapsackSolver(sizes, capacity)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = knapsack.most_valuable(dual_prices)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = basis_inverse @ entering
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            np.argmin(pattern_counts[candidate_rows] / direction[candidate_rows])
        ]
        step = pattern_counts[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        pattern_counts = np.maximum(pattern_counts - step * direction, 0)
        basis_inverse -= np.outer(direction, pivot_row)
        basis[leaving], pattern_counts[leaving], basis_inverse[leaving] = (
            entering,
            step,
            pivot_row,
        )
    else:
        logger.warning(
            "The packing of %d sizes was cut short and may be less dense", len(sizes)
        )
    return [
        (pattern, int(count + _TOLERANCE))
        for pattern, count in zip(basis, pattern_counts, strict=True)
    ]


class _KnapsackSolver:
    """Solves the unbounded knapsack problem for a single sequence by dynamic programming."""

    def __init__(self, sizes: np.ndarray, capacity: int):
        self._sizes, self._capacity = sizes, capacity
        # Capacities less than min_size apart are independent, so they can be computed as one block.
        # Those strictly between capacity - min_size and the full capacity are never needed.
        min_size = int(sizes.min())
        capacities = np.arange(min_size, capacity - min_size + 1)
        blocks = [
            *np.split(capacities, np.arange(min_size, len(capacities), min_size)),
            np.array([capacity]),
        ]
        self._blocks = [(block, self._left(block[:, None])) for block in blocks]

    def most_valuable(self, prices: np.ndarray) -> np.ndarray:
        best_value = np.append(np.zeros(self._capacity + 1), -np.inf)
        for capacities, remaining in self._blocks:
            best_value[capacities] = (best_value[remaining] + prices).max(
                axis=1, initial=0
            )
        pattern = np.zeros(len(prices), np.int64)
        free_space = self._capacity
        while best_value[free_space] > 0:
            size_index = np.argmax(best_value[self._left(free_space)] + prices)
            pattern[size_index] += 1
            free_space -= self._sizes[size_index]
        return pattern

    def _left(self, free_space) -> np.ndarray:
        """Return the space remaining after adding each size, or -1 where it does not fit."""
        return np.maximum(free_space - self._sizes, -1)


def _fill_layouts(
    group_counts: list[tuple[_LengthGroup, int]], empty_layout: Layout
) -> list[Layout]:
    layouts = [empty_layout]
    for group, count in group_counts:
        for _ in range(count):
            layouts = [
                layout.adding(length, 1, num_sequences)
                for layout in layouts
                for length, num_sequences in group.take(layout.sequences)
            ]
    return layouts
