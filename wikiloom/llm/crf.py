"""Inference for conditional random fields (CRFs), vectorized over many chains of nodes.

Label 0 means "outside". Scores are in log space; potentials are their exponentials.
"""

from typing import NamedTuple

import numpy as np

# Message passing has converged when no marginal changes by more than TOLERANCE. Convergence is not
# guaranteed on a graph with cycles, so the result after MAX_SWEEPS is used as a fallback.
TOLERANCE, MAX_SWEEPS = 1e-3, 30
_NODES_AT_ONCE = 1 << 17


class Chains:
    """Linear chains of consecutive nodes, indexed by depth so they can be processed in parallel."""

    def __init__(self, is_first: np.ndarray):
        self.first = np.flatnonzero(is_first)
        lengths = np.diff(self.first, append=len(is_first))
        self.last = self.first + lengths - 1
        self.following = np.flatnonzero(~is_first)
        depth = self.following - np.repeat(self.first, lengths - 1)
        by_depth = self.following[np.argsort(depth, kind="stable")]
        self.steps = np.split(by_depth, np.cumsum(np.bincount(depth))[1:-1])


class Messages(NamedTuple):
    """Forward and backward sum-product messages for each node in a set of chains."""

    chains: Chains
    own: np.ndarray
    pair: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    @classmethod
    def along(
        cls, chains: Chains, scores: np.ndarray, pair_scores: np.ndarray
    ) -> "Messages":
        unary = _softmax(scores)
        pairwise = np.exp(pair_scores)
        forward = np.ones_like(unary)
        backward = np.ones_like(unary)
        for idx in chains.steps:
            forward[idx] = _normalize_rows(
                (forward[idx - 1] * unary[idx - 1]) @ pairwise
            )
        for idx in reversed(chains.steps):
            backward[idx - 1] = _normalize_rows(
                (backward[idx] * unary[idx]) @ pairwise.T
            )
        return cls(chains, unary, pairwise, forward, backward)

    def heard(self) -> np.ndarray:
        return np.log(self.forward * self.backward)

    def marginals(self) -> np.ndarray:
        return _normalize_rows(self.forward * self.own * self.backward)

    def expected_pairs(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        idx = self.chains.following
        left = self.forward[idx - 1] * self.own[idx - 1]
        right = self.backward[idx] * self.own[idx]
        return _expected_pair_counts(left, self.pair, right)


class SkipEdges(NamedTuple):
    """Edges from each mention of an entity to its lead, the mention with the most local evidence.

    This star topology needs one edge per mention, whereas linking all pairs would be quadratic.
    """

    leads: np.ndarray
    others: np.ndarray
    shares: np.ndarray

    @classmethod
    def between(cls, mention_ids: np.ndarray, evidence: np.ndarray) -> "SkipEdges":
        """Build edges between nodes with equal ``mention_ids``. Nodes with id 0 are not linked."""
        nodes = np.flatnonzero(mention_ids)
        nodes = nodes[np.argsort(-evidence[nodes], kind="stable")]
        entities = np.unique_all(mention_ids[nodes])
        leads = nodes[entities.indices][entities.inverse_indices]
        is_non_lead = leads != nodes
        edge_counts = entities.counts[entities.inverse_indices[is_non_lead], None] - 1
        return cls(leads[is_non_lead], nodes[is_non_lead], 1 / edge_counts)


class PropagationResult(NamedTuple):
    """Scores updated with skip-edge messages, and the expected label pair counts on those edges."""

    scores: np.ndarray
    edges: SkipEdges
    expected_pairs: np.ndarray


def add_boundary_transitions(
    scores: np.ndarray, chains: Chains, transitions: np.ndarray
) -> np.ndarray:
    """Return the scores with transitions from and to "outside" added at the ends of each chain."""
    scores = scores.astype(float)
    scores[chains.first] += transitions[0]
    scores[chains.last] += transitions[:, 0]
    return scores


def propagate(
    scores: np.ndarray,
    chains: Chains,
    transitions: np.ndarray,
    mention_ids: np.ndarray,
    agreement: np.ndarray,
    tolerance: float = TOLERANCE,
) -> PropagationResult:
    """Run loopy belief propagation, alternating between the chains and the skip edges.

    A lead receives the mean of its mentions' messages rather than their sum, so repetition alone
    can neither turn a word into an entity nor outweigh a single mention with strong evidence.
    """
    updated_scores = scores
    edges = None
    pairwise = np.exp(agreement)
    beliefs = None
    for _ in range(MAX_SWEEPS):
        chain_messages = Messages.along(chains, updated_scores, transitions)
        prev_beliefs = beliefs
        beliefs = chain_messages.marginals()
        if edges and np.abs(beliefs - prev_beliefs).max(initial=0) <= tolerance:
            break
        edges = edges or SkipEdges.between(mention_ids, -beliefs[:, 0])
        chain_scores = scores + chain_messages.heard()
        other_probs = _softmax(chain_scores[edges.others])
        messages_to_leads = np.log(other_probs @ pairwise.T) * edges.shares
        skip_messages = np.zeros_like(scores)
        np.add.at(skip_messages, edges.leads, messages_to_leads)
        lead_probs = _softmax(
            (chain_scores + skip_messages)[edges.leads] - messages_to_leads
        )
        skip_messages[edges.others] = np.log(lead_probs @ pairwise)
        updated_scores = scores + skip_messages
    return PropagationResult(
        updated_scores, edges, _expected_pair_counts(lead_probs, pairwise, other_probs)
    )


def viterbi(scores: np.ndarray, chains: Chains, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring label sequence for each chain."""
    best_scores = scores.copy()
    backpointers = np.zeros(scores.shape, np.int8)
    for idx in chains.steps:
        path_scores = best_scores[idx - 1, :, None] + transitions
        backpointers[idx] = path_scores.argmax(axis=1)
        best_scores[idx] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for idx in reversed(chains.steps):
        labels[idx - 1] = backpointers[idx, labels[idx]]
    return labels


def label_gains(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each node's maximum gain over "outside" for starting and for continuing a span."""
    exit_scores = transitions[:, 0] - transitions[0, 0]
    transition_gains = (
        transitions - transitions[0, 0] + exit_scores - exit_scores[:, None]
    )
    relative_scores = np.ascontiguousarray(scores.T[1:]) - scores[:, 0]
    bonuses = np.array(
        [transition_gains[0, 1:], transition_gains[1:, 1:].max(axis=0)], scores.dtype
    )
    return (relative_scores + bonuses[:, :, None]).max(axis=1)


def best_span_gain(start_gains: np.ndarray, continue_gains: np.ndarray) -> np.ndarray:
    """Return an upper bound on the gain of any span through each node, given its ``label_gains``.

    A node with a negative bound is "outside" in the best labelling. This holds for nearly all nodes
    in prose, and splits a text into short chains that decode independently with the same result.
    """
    blocks = [
        slice(n, n + _NODES_AT_ONCE) for n in range(0, len(start_gains), _NODES_AT_ONCE)
    ]
    best, carry = np.empty_like(start_gains), -np.inf
    for block in blocks:
        prefix_sums = np.cumsum(continue_gains[block], dtype=float)
        best[block] = prefix_sums + np.maximum(
            np.maximum.accumulate(start_gains[block] - prefix_sums), carry
        )
        carry = best[block][-1]
    carry = 0.0
    for block in reversed(blocks):
        prefix_sums = np.cumsum(continue_gains[block], dtype=float)
        suffix_max = np.maximum(
            np.maximum.accumulate(prefix_sums[::-1])[::-1], prefix_sums[-1] + carry
        )
        best[block] += suffix_max - prefix_sums
        carry = max(suffix_max[0], 0.0)
    return best


def _expected_pair_counts(
    left: np.ndarray, pairwise: np.ndarray, right: np.ndarray
) -> np.ndarray:
    normalizers = ((left @ pairwise) * right).sum(axis=1, keepdims=True)
    return pairwise * ((left / normalizers).T @ right)


def _softmax(scores: np.ndarray) -> np.ndarray:
    return _normalize_rows(np.exp(scores - scores.max(axis=1, keepdims=True)))


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
