"""Training and decoding for a conditional random field (CRF) that tags token spans.

The model is a skip-chain CRF (Sutton and McCallum, 2004) if its scheme sets ``skip_edges``, and a
linear-chain CRF otherwise. Labels use BIO encoding: 0 is O, and kind k has B = 2k + 1, I = 2k + 2.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from wikiloom.llm import crf
from wikiloom.llm.arrays import Texts
from wikiloom.llm.tagger_features import (
    CONTEXT_OFFSETS,
    FeatureTokenizer,
    TaggingScheme,
    TokenBatch,
)

Span = tuple[str, int, int]
Example = tuple[str, Sequence[Span]]

_MAX_BATCH_TOKENS = 8192
_CHAIN_TOKENS_AT_ONCE = 65_536
# A mention group is included in loopy belief propagation if any of its mentions is within this
# score margin of being labelled without skip edges.
_DOUBT = 4.0
_TRAINING_BATCH_SIZE = 48
# Gradients are estimates anyway, so messages only need to converge loosely during training.
_TRAINING_TOLERANCE = 0.1
# Softmax-margin cost of a false positive in training (Gimpel and Smith, 2010). Real text has far
# fewer spans than the training examples.
_MARGIN = 2.0
# Learning rates and L2 penalties, in ``TaggerWeights`` field order. Dozens of token weights sum to
# one score, so they get a low learning rate and stronger regularisation.
_LEARNING_RATES = (0.06, 0.06, 0.15, 0.3)
_REGULARIZATION_PENALTIES = (0.03, 0.001, 0.001, 0.001)


class TaggerWeights(NamedTuple):
    """Label weights for context attributes, file features, transitions and mention agreement."""

    tokens: np.ndarray
    files: np.ndarray
    transitions: np.ndarray
    agreement: np.ndarray


@dataclass
class Tagger:
    """A trained CRF. Model size depends on the scheme, not on the amount of training data."""

    scheme: TaggingScheme
    attributes: dict[str, int]
    weights: TaggerWeights

    @classmethod
    def fit(
        cls,
        scheme: TaggingScheme,
        labelled_df: DataFrame,
        max_examples: int = 5000,
        epochs: int = 4,
    ) -> "Tagger":
        """Train on at most ``max_examples`` rows of ``text`` and ``spans`` (kind, start, end)."""
        shuffled_df = (
            labelled_df.select("text", "spans").dropna().orderBy(xxhash64("text"))
        )
        return cls.train(scheme, shuffled_df.limit(max_examples).collect(), epochs)

    @classmethod
    def train(
        cls, scheme: TaggingScheme, examples: Sequence[Example], epochs: int = 4
    ) -> "Tagger":
        """Maximise conditional likelihood with RMSProp, using loopy belief propagation for skip edges."""
        tokenizer = FeatureTokenizer(scheme)
        batches = [
            _tokenize_and_label(
                tokenizer, scheme, examples[start : start + _TRAINING_BATCH_SIZE]
            )
            for start in range(0, len(examples), _TRAINING_BATCH_SIZE)
        ]
        attribute_names = sorted(
            {name for attributes in tokenizer.types for name in attributes}
        )
        num_labels = 2 * len(scheme.kinds) + 1
        shapes = (
            (len(CONTEXT_OFFSETS), len(attribute_names)),
            (len(scheme.file_features) + 1,),
            (num_labels,),
            (num_labels,),
        )
        weights = TaggerWeights(*(np.zeros((*shape, num_labels)) for shape in shapes))
        tagger = cls(
            scheme, {name: index for index, name in enumerate(attribute_names)}, weights
        )
        attribute_matrix = tagger.attribute_rows(list(tokenizer.types))
        mean_squares = [np.zeros_like(param) for param in weights]
        steps = batches * epochs
        for step, (tokens, true_labels) in enumerate(steps):
            gradients = tagger._gradients(attribute_matrix, tokens, true_labels)
            for param, gradient, mean_square, learning_rate, penalty in zip(
                weights,
                gradients,
                mean_squares,
                _LEARNING_RATES,
                _REGULARIZATION_PENALTIES,
                strict=True,
            ):
                gradient -= penalty * param
                mean_square += (gradient**2 - mean_square) / min(step + 1, 5)
                param += (
                    2
                    * learning_rate
                    * (1 - step / len(steps))
                    * gradient
                    / np.sqrt(mean_square + 0.01)
                )
        return tagger

    @cached_property
    def _forbidden(self) -> np.ndarray:
        """Large penalty for invalid BIO transitions: an I label not preceded by the same kind."""
        prev_label, next_label = np.indices(self.weights.transitions.shape)
        is_invalid = (
            (next_label > 0)
            & (next_label % 2 == 0)
            & (prev_label != next_label)
            & (prev_label != next_label - 1)
        )
        return -30.0 * is_invalid

    @property
    def transitions(self) -> np.ndarray:
        return self.weights.transitions + self._forbidden

    def attribute_rows(self, types: list[tuple[str, ...]]) -> np.ndarray:
        """Return a multi-hot row per token type, ignoring attributes not seen in training."""
        rows = np.zeros((len(types), len(self.attributes)))
        for row, names in zip(rows, types, strict=True):
            row[
                [self.attributes[name] for name in names if name in self.attributes]
            ] = 1
        return rows

    def scores(
        self, type_scores: np.ndarray, tokens: TokenBatch, at: np.ndarray
    ) -> np.ndarray:
        """Return emission scores for the token indices ``at``, given scores per offset and type."""
        total = (tokens.files[tokens.owners[at]] @ self.weights.files).astype(
            type_scores.dtype
        )
        for offset_scores, types in zip(
            type_scores, tokens.types_near(at), strict=True
        ):
            total += offset_scores.take(types, axis=0)
        return total

    def propagate(
        self, scores: np.ndarray, chains: crf.Chains, mentions: np.ndarray
    ) -> crf.PropagationResult:
        return crf.propagate(
            scores, chains, self.transitions, mentions, self.weights.agreement
        )

    def _gradients(
        self, attribute_matrix: np.ndarray, tokens: TokenBatch, true_labels: np.ndarray
    ) -> TaggerWeights:
        """Return the gradient of each weight: observed minus expected feature counts."""
        all_indices = np.arange(len(true_labels))
        transitions = self.transitions
        observed = np.eye(len(transitions))[true_labels]
        chains = crf.Chains(np.diff(tokens.owners, prepend=-1) != 0)
        scores = self.scores(
            attribute_matrix @ self.weights.tokens, tokens, all_indices
        )
        scores = crf.add_boundary_transitions(scores, chains, transitions)
        scores[true_labels == 0, 1:] += _MARGIN
        agreement_grad = np.zeros_like(transitions)
        if self.scheme.skip_edges:
            skip_edge_args = (
                tokens.mentions,
                self.weights.agreement,
                _TRAINING_TOLERANCE,
            )
            scores, edges, expected = crf.propagate(
                scores, chains, transitions, *skip_edge_args
            )
            agreement_grad = observed[edges.leads].T @ observed[edges.others] - expected
        messages = crf.Messages.along(chains, scores, transitions)
        errors = observed - messages.marginals()
        transition_grad = observed[chains.following - 1].T @ observed[chains.following]
        transition_grad -= messages.expected_pairs()
        transition_grad[0] += errors[chains.first].sum(axis=0)
        transition_grad[:, 0] += errors[chains.last].sum(axis=0)
        errors_by_label = np.ascontiguousarray(errors.T)
        errors_by_type = [
            [
                np.bincount(types, error, len(attribute_matrix))
                for error in errors_by_label
            ]
            for types in tokens.types_near(all_indices)
        ]
        attribute_grad = (np.array(errors_by_type) @ attribute_matrix).transpose(
            0, 2, 1
        )
        return TaggerWeights(
            attribute_grad,
            tokens.files[tokens.owners].T @ errors,
            transition_grad,
            agreement_grad,
        )


class Decoder:
    """Applies a tagger to batches of texts, caching token types and their scores between batches."""

    def __init__(self, tagger: Tagger):
        self._tagger = tagger
        self._reader = FeatureTokenizer(tagger.scheme)
        self._type_scores = np.zeros(
            (len(CONTEXT_OFFSETS), 0, len(tagger.transitions)), np.float32
        )

    def spans(self, texts: Texts) -> list[list[Span]]:
        """Return the spans of each text in order, as code point offsets with an exclusive end."""
        tokens = self._reader.read(texts)
        new_types = list(islice(self._reader.types, self._type_scores.shape[1], None))
        new_scores = (
            self._tagger.attribute_rows(new_types) @ self._tagger.weights.tokens
        )
        self._type_scores = np.concatenate(
            [self._type_scores, new_scores], axis=1, dtype=np.float32
        )
        indices, labels = self._labels(tokens)
        kinds, in_span = (labels + 1) // 2, labels > 0
        is_continuation = in_span & (labels % 2 == 0) & (np.diff(kinds, prepend=0) == 0)
        is_continuation &= ~_is_chain_start(tokens, indices)
        span_starts = np.flatnonzero(in_span & ~is_continuation)
        last_tokens = indices[in_span & ~np.roll(is_continuation, -1)]
        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts.strings))]
        for kind, first, last in zip(
            kinds[span_starts], indices[span_starts], last_tokens, strict=True
        ):
            start = int(tokens.ends[first] - tokens.lengths[first])
            end = int(tokens.ends[last])
            spans_by_text[tokens.owners[first]].append(
                (self._tagger.scheme.kinds[kind - 1], start, end)
            )
        return [
            spans and self._well_formed(spans, texts.strings[i])
            for i, spans in enumerate(spans_by_text)
        ]

    def _well_formed(self, spans: list[Span], text: pa.Scalar) -> list[Span]:
        content = text.as_py()
        patterns = self._tagger.scheme.forms
        return [
            (kind, start, end)
            for kind, start, end in spans
            if kind not in patterns or re.fullmatch(patterns[kind], content[start:end])
        ]

    def _labels(self, tokens: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate token indices and labels. Only chains with skip edges are decoded jointly."""
        tagger = self._tagger
        is_candidate, has_skip_edge = self._undecided(tokens)
        indices = np.flatnonzero(is_candidate)
        is_start = _is_chain_start(tokens, indices)
        chain_ids = is_start.cumsum() - 1
        is_joint = np.bincount(chain_ids, has_skip_edge[indices]) > 0
        batch_ids = np.where(
            is_joint, -1, np.flatnonzero(is_start) // _CHAIN_TOKENS_AT_ONCE
        )[chain_ids]
        labels = np.zeros(len(indices), np.int8)
        for batch_id in np.unique(batch_ids):
            in_batch = batch_ids == batch_id
            batch_indices = indices[in_batch]
            chains = crf.Chains(is_start[in_batch])
            scores = tagger.scores(self._type_scores, tokens, batch_indices)
            scores = crf.add_boundary_transitions(scores, chains, tagger.transitions)
            if batch_id < 0:
                mentions = tokens.mentions[batch_indices] * has_skip_edge[batch_indices]
                scores = tagger.propagate(scores, chains, mentions).scores
            labels[in_batch] = crf.viterbi(scores, chains, tagger.transitions)
        return indices, labels

    def _undecided(self, tokens: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the candidate tokens (which may be in a span) and of those with skip edges."""
        gains = np.empty((2, len(tokens.owners)), np.float32)
        for start in range(0, gains.shape[1], _MAX_BATCH_TOKENS):
            batch_gains = gains[:, start : start + _MAX_BATCH_TOKENS]
            indices = np.arange(start, start + batch_gains.shape[1])
            scores = self._tagger.scores(self._type_scores, tokens, indices)
            batch_gains[:] = crf.label_gains(scores, self._tagger.transitions)
        has_skip_edge = tokens.mentions != 0
        if has_skip_edge.any():
            candidate_mentions = tokens.mentions[
                has_skip_edge & (crf.best_span_gain(*gains) > -_DOUBT)
            ]
            has_skip_edge[has_skip_edge] = np.isin(
                tokens.mentions[has_skip_edge], candidate_mentions
            )
            agreement = self._tagger.weights.agreement
            gains[:, has_skip_edge] += np.float32((agreement - agreement[:, :1]).max())
        return (crf.best_span_gain(*gains) >= 0) | has_skip_edge, has_skip_edge


def _is_chain_start(tokens: TokenBatch, at: np.ndarray) -> np.ndarray:
    """Flag the candidate tokens that start a chain. Chains break at non-candidates and text boundaries."""
    return np.diff(at + tokens.owners[at], prepend=-2) != 1


def _tokenize_and_label(
    tokenizer: FeatureTokenizer, scheme: TaggingScheme, examples: Sequence[Example]
) -> tuple[TokenBatch, np.ndarray]:
    tokens = tokenizer.read(
        Texts.of(pa.array([text for text, _ in examples], pa.string()))
    )
    labels = np.zeros(len(tokens.owners), np.int64)
    starts = tokens.ends - tokens.lengths
    for text_index, (_, spans) in enumerate(examples):
        in_text = tokens.owners == text_index
        for kind, start, end in spans:
            span_tokens = np.flatnonzero(
                in_text & (tokens.ends > start) & (starts < end)
            )
            labels[span_tokens] = 2 * scheme.kinds.index(kind) + 2
            labels[span_tokens[:1]] -= 1
    return tokens, labels
