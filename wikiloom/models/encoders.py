"""Encoders that convert a text column into an embedding column."""

import functools
import hashlib
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, FloatType

from wikiloom.functions.text import null_to_empty
from wikiloom.functions.vectors import DEFAULT_DIMENSION, from_matrix


class EncoderSignature(NamedTuple):
    """The encoder name and dimension, which must match for embeddings to be comparable."""

    encoder: str
    dimension: int


class Encoder(ABC):
    """A lightweight, picklable model specification. Weights are loaded on the executors."""

    @property
    def name(self) -> str:
        """Encoders may share a name only if they produce identical vectors at a given dimension."""
        return type(self).__qualname__

    @abstractmethod
    def encode_batch(self, texts: list[str]) -> np.ndarray:
        """Return an embedding matrix with one row per text."""

    def encode(self, text: Column) -> Column:
        """Return the unnormalized embedding of each text. Null is encoded as an empty string."""

        def encode_texts(texts: pa.Array) -> pa.Array:
            return from_matrix(
                np.asarray(self.encode_batch(texts.to_pylist()), np.float32)
            )

        return arrow_udf(encode_texts, ArrayType(FloatType()))(null_to_empty(text))


@dataclass(frozen=True)
class HashingEncoder(Encoder):
    """Signed feature hashing of lowercased words (Weinberger et al., 2009).

    Requires no weights. Captures lexical overlap but not semantic similarity.
    """

    dimension: int = DEFAULT_DIMENSION

    @property
    def name(self) -> str:
        return "hashing"

    def encode_batch(self, texts: list[str]) -> np.ndarray:
        # Strip first: Arrow's splitter is unreliable on an array that ends in whitespace.
        lowercased = pa.array(
            [text.lower().strip() for text in texts], pa.large_string()
        )
        words_by_text = pc.utf8_split_whitespace(lowercased)
        words = pc.list_flatten(words_by_text).dictionary_encode()
        buckets, signs = self._hash(words.dictionary)
        word_indices = words.indices.to_numpy()
        row_indices = pc.list_parent_indices(words_by_text).to_numpy()
        flat_indices = row_indices * self.dimension + buckets[word_indices]
        totals = np.bincount(
            flat_indices, signs[word_indices], minlength=len(texts) * self.dimension
        )
        return totals.reshape(len(texts), self.dimension)

    def _hash(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = vocabulary.cast(pa.large_binary()).to_pylist()
        digests = b"".join(
            hashlib.md5(w, usedforsecurity=False).digest()[:4] for w in encoded
        )
        quotients, buckets = np.divmod(
            np.frombuffer(digests, ">u4").astype(np.int64), self.dimension
        )
        # Splitting an empty string yields an empty token, which must not be counted.
        is_word = pc.binary_length(vocabulary).to_numpy() > 0
        return buckets, (1 - 2 * (quotients % 2)) * is_word


@dataclass(frozen=True)
class SentenceModelEncoder(Encoder):
    """A pretrained model, loaded by name or path. Executors need ``sentence-transformers``."""

    model: str
    dimension: int
    batch_size: int = 64

    @property
    def name(self) -> str:
        return f"sentence-transformers:{self.model}"

    def encode_batch(self, texts: list[str]) -> np.ndarray:
        model = _load_sentence_model(self.model)
        vectors = model.encode(
            texts, batch_size=self.batch_size, show_progress_bar=False
        )
        # Fail fast: search would silently skip vectors with the wrong dimension.
        if len(vectors[0]) != self.dimension:
            raise ValueError(
                f"{self.model} has dimension {len(vectors[0])}, not {self.dimension}"
            )
        return vectors


def create_encoder(name: str, dimension: int = DEFAULT_DIMENSION) -> Encoder:
    """Create an encoder by name: ``hashing`` or ``sentence-transformers:MODEL``."""
    kind, _, model = name.partition(":")
    if name == "hashing":
        return HashingEncoder(dimension)
    if kind == "sentence-transformers" and model:
        return SentenceModelEncoder(model, dimension)
    raise ValueError(f"unknown encoder {name!r}")


@functools.cache
def _load_sentence_model(model: str) -> Any:
    try:
        from sentence_transformers import SentenceTransformer
    except ImportError as error:
        raise ImportError(
            "sentence models need the 'neural' extra on every executor"
        ) from error
    return SentenceTransformer(model)
