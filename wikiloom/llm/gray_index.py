"""A hierarchical Hamming index over the fingerprints of one shard (Tang et al., 2015)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 4
# Maximum number of branches expanded per batch, which bounds the memory used by a search.
BRANCHES = 1 << 16


class _TreeLevel(NamedTuple):
    """For each node, the bits common to all its descendants and not already fixed by its parent."""

    masks: np.ndarray
    patterns: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A tree of common bits over fingerprints sorted in Gray order, where neighbours share most bits.

    Each bit of a fingerprint is stored at exactly one node on its path, as close to the root as
    possible. The bit differences along a path therefore sum to the Hamming distance, and a subtree
    is pruned as soon as the partial distance exceeds the threshold.
    """

    def __init__(self, fingerprints: np.ndarray):
        codes = fingerprints.view(np.uint64)
        self._order = np.argsort(gray_rank(codes))
        self._codes = codes[self._order]
        self._levels: list[_TreeLevel] = []
        ones, zeros = self._codes, ~self._codes
        while len(ones) > 1:
            group_starts = np.arange(0, len(ones), FANOUT)
            parent_ones = np.bitwise_and.reduceat(ones, group_starts)
            parent_zeros = np.bitwise_and.reduceat(zeros, group_starts)
            inherited = np.repeat(parent_ones | parent_zeros, FANOUT)[: len(ones)]
            self._levels.append(_TreeLevel((ones | zeros) & ~inherited, ones))
            ones, zeros = parent_ones, parent_zeros
        self._levels.append(_TreeLevel(ones | zeros, ones))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all pairs within ``max_distance`` bits, as indices into the input array."""
        all_queries = np.arange(len(self._codes))
        root = np.zeros_like(all_queries)
        initial_distances = np.zeros(len(all_queries), np.uint8)
        stack = [(len(self._levels) - 1, all_queries, root, initial_distances)]
        while stack:
            height, queries, nodes, distances = stack.pop()
            masks, patterns = self._levels[height]
            diff_bits = (self._codes[queries] ^ patterns[nodes]) & masks[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            last_leaf = (nodes + 1) * FANOUT**height - 1
            active = np.flatnonzero((distances <= max_distance) & (last_leaf > queries))
            if height == 0:
                yield self._order[queries[active]], self._order[nodes[active]]
                continue
            for start in range(0, len(active), BRANCHES):
                parents = np.repeat(active[start : start + BRANCHES], FANOUT)
                children = nodes[parents] * FANOUT + np.arange(len(parents)) % FANOUT
                exists = children < len(self._levels[height - 1].masks)
                parents = parents[exists]
                stack.append(
                    (height - 1, queries[parents], children[exists], distances[parents])
                )

    def groups(self, max_distance: int) -> np.ndarray:
        """Label each fingerprint with the lowest index in its connected component of close pairs."""
        roots = np.arange(len(self._codes))
        for left, right in self.close_pairs(max_distance):
            while (unmerged := roots[left] != roots[right]).any():
                left = roots[left[unmerged]]
                right = roots[right[unmerged]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while (roots != (grandparents := roots[roots])).any():
                    roots = grandparents
        return roots
