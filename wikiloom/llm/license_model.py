"""Sparse logistic regression that predicts a paragraph's license family from its word n-grams."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise, product
from random import Random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from wikiloom.llm import license_notices as notices
from wikiloom.llm.invented_text import generate_prose, word
from wikiloom.llm.license_notices import UNKNOWN
from wikiloom.llm.stop_words import STOP_WORDS

_STEPS, _RATE, _SPARSITY = 150, 1.0, 0.15
_HOLDOUT_INTERVAL = 4
_TEMPERATURES = np.geomspace(0.5, 4, 13)
_UNKNOWN_SHIFTS = np.linspace(-3, 3, 13)


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated linear classifier over ``families``, with a bias and sparse n-gram weights."""

    families: list[str]
    bias: list[float]
    weights: dict[str, list[float]]

    @classmethod
    def fit(cls, labeled_df: DataFrame, max_examples: int = 20_000) -> "LicenseModel":
        """Train on at most ``max_examples`` rows with ``paragraph`` and ``family`` columns."""
        valid_df = labeled_df.select("paragraph", "family").dropna()
        return cls.train(
            valid_df.orderBy(xxhash64("paragraph")).limit(max_examples).collect()
        )

    @classmethod
    def train(cls, examples: Sequence[tuple[str, str]]) -> "LicenseModel":
        """Fit with an L1 penalty on three quarters of the examples, and calibrate on the rest.

        Calibration picks the temperature and unknown-class shift that maximize held-out likelihood.
        """
        families = [UNKNOWN, *sorted({family for _, family in examples} - {UNKNOWN})]
        labels = np.array([families.index(family) for _, family in examples], int)
        occurrences = [
            (i, ngram)
            for i, (text, _) in enumerate(examples)
            for ngram in _extract_features(text)
        ]
        doc_freq = Counter(ngram for _, ngram in occurrences)
        occurrences = [(i, ngram) for i, ngram in occurrences if doc_freq[ngram] > 1]
        rows = np.array([i for i, _ in occurrences], int)
        ngrams, columns = np.unique(
            [ngram for _, ngram in occurrences], return_inverse=True
        )

        def compute_logits(weights: np.ndarray) -> np.ndarray:
            sums = [
                np.bincount(rows, family_weights[columns], len(labels))
                for family_weights in weights
            ]
            return np.array(sums) + weights[:, -1:]

        is_held_out = (
            np.arange(len(labels)) % _HOLDOUT_INTERVAL == _HOLDOUT_INTERVAL - 1
        )
        weights = np.zeros((len(families), len(ngrams) + 1))
        squared_gradients = np.ones_like(weights)
        for _ in range(_STEPS):
            errors = (
                np.eye(len(families))[:, labels] - _softmax(compute_logits(weights))
            ) * ~is_held_out
            gradient = np.array(
                [
                    np.bincount(columns, error[rows], len(ngrams) + 1)
                    for error in errors
                ],
                float,
            )
            gradient[:, -1] = errors.sum(axis=1)
            squared_gradients = 0.9 * squared_gradients + gradient**2 + 0.01
            learning_rates = _RATE / np.sqrt(squared_gradients)
            weights += learning_rates * gradient
            weights -= weights.clip(
                -_SPARSITY * learning_rates, _SPARSITY * learning_rates
            )
        temperature, shift = _fit_calibration(
            compute_logits(weights)[:, is_held_out], labels[is_held_out]
        )
        weights[0, -1] += shift
        *ngram_weights, bias = (weights.T / temperature).round(4).tolist()
        nonzero_weights = {
            str(ngram): row
            for ngram, row in zip(ngrams, ngram_weights, strict=True)
            if any(row)
        }
        return cls(families, bias, nonzero_weights)


@cache
def default_model(examples: int = 3000, seed: int = 0) -> LicenseModel:
    """Return a model trained on ``examples`` synthetic paragraphs built from standard notices."""
    return LicenseModel.train(generate_license_examples(examples, seed))


def generate_license_examples(count: int, seed: int) -> list[tuple[str, str]]:
    """Generate (paragraph, family) pairs: notices embedded in prose, some with a word dropped."""
    rng = Random(seed)

    def generate_example() -> tuple[str, str]:
        family = (
            UNKNOWN if rng.random() < 0.3 else rng.choice(list(notices.LICENSE_NAMES))
        )
        names = notices.LICENSE_NAMES.get(
            family, (*notices.NON_TARGET_LICENSE_NAMES, f"{word(rng)} License")
        )
        excerpts = notices.LICENSE_EXCERPTS.get(family, ())
        if family == UNKNOWN:
            name = rng.choice(rng.choice(list(notices.LICENSE_NAMES.values())))
            mentions = (template.format(name) for template in notices.MENTION_TEMPLATES)
            excerpts = (*notices.NON_LICENSE_SENTENCES, *mentions, "", "", "")
        templated_notice = rng.choice(notices.NOTICE_TEMPLATES).format(
            rng.choice(names)
        )
        use_excerpt = excerpts and rng.random() < 0.45
        notice_words = (
            rng.choice(excerpts) if use_excerpt else templated_notice
        ).split()
        if len(notice_words) > 25 and rng.random() < 0.3:
            del notice_words[rng.randrange(10)]
        prefix, suffix = (generate_prose(rng, rng.choice((0, 0, 8))) for _ in range(2))
        return " ".join([prefix, *notice_words, suffix]).strip(), family

    return [generate_example() for _ in range(count)]


def words(text: str) -> list[str]:
    """Split text into lowercase alphanumeric tokens, normalizing "licence" to "license"."""
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def word_pairs(text: str) -> list[str]:
    return sorted({" ".join(pair) for pair in pairwise(words(text))})


def _extract_features(text: str) -> list[str]:
    """Return the distinct unigrams and bigrams, excluding those made up only of stop words."""
    ngrams = sorted({*words(text), *word_pairs(text)})
    return [ngram for ngram in ngrams if not set(ngram.split()).issubset(STOP_WORDS)]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _fit_calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    def loss(params: tuple[float, float]) -> tuple[float, float]:
        temperature, shift = params
        shifted_logits = logits + shift * (np.arange(len(logits)) == 0)[:, None]
        true_class_probs = _softmax(shifted_logits / temperature)[
            labels, np.arange(len(labels))
        ]
        return -np.log(true_class_probs + 1e-12).sum(), abs(shift) + abs(
            np.log(temperature)
        )

    return min(product(_TEMPERATURES, _UNKNOWN_SHIFTS), key=loss)
