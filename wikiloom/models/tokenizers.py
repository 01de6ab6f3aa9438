"""Tokenizers that count tokens and truncate texts to a language model's token limit."""

import functools
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Any, ClassVar

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, least, struct, when

from wikiloom.functions.text import first_words, null_to_empty, word_count

_TRUNCATION_SCHEMA = "text string, full_tokens long, kept_tokens long"
_ARROW_TRUNCATION_TYPE = pa.struct(
    {"text": pa.string(), "full_tokens": pa.int64(), "kept_tokens": pa.int64()}
)


class Tokenizer(ABC):
    # Tokens to reserve because text can tokenize differently once inserted into a template. Use 0
    # if token counts are additive for texts joined by whitespace.
    joint_tokens: ClassVar[int] = 4

    @abstractmethod
    def count(self, text: Column) -> Column:
        """Return the number of tokens in ``text``."""

    @abstractmethod
    def cut(self, text: Column, limit: Column) -> Column:
        """Truncate ``text`` to ``limit`` tokens.

        Return a struct of the truncated ``text`` and the token counts before (``full_tokens``) and
        after (``kept_tokens``) truncation.
        """


@dataclass(frozen=True)
class WhitespaceTokenizer(Tokenizer):
    """Treats each word as one token. Runs in the JVM and needs no vocabulary."""

    joint_tokens: ClassVar[int] = 0

    def count(self, text: Column) -> Column:
        return word_count(text)

    def cut(self, text: Column, limit: Column) -> Column:
        num_tokens = word_count(text)
        truncated = when(num_tokens > limit, first_words(text, limit)).otherwise(
            null_to_empty(text)
        )
        return struct(
            truncated.alias("text"),
            num_tokens.alias("full_tokens"),
            least(num_tokens, limit).alias("kept_tokens"),
        )


@dataclass(frozen=True)
class SubwordTokenizer(Tokenizer):
    """Uses a model's vocabulary, from a ``tokenizer.json`` file that every executor can read.

    A relative path is resolved against ``TOKENIZER_DIR``.
    """

    path: str

    def count(self, text: Column) -> Column:
        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(
                [len(self._encode(text)) for text in texts.to_pylist()], pa.int64()
            )

        return arrow_udf(count_tokens, "long")(null_to_empty(text))

    def cut(self, text: Column, limit: Column) -> Column:
        def truncate_texts(texts: pa.Array, limits: pa.Array) -> pa.Array:
            return pa.array(
                list(map(self._cut, texts.to_pylist(), limits.to_pylist())),
                _ARROW_TRUNCATION_TYPE,
            )

        return arrow_udf(truncate_texts, _TRUNCATION_SCHEMA)(null_to_empty(text), limit)

    def _cut(self, text: str, limit: int) -> tuple[str, int, int]:
        tokens = self._encode(text)
        full_tokens = len(tokens)
        # Re-encode: a character can span tokens, and a truncated word can tokenize differently.
        while len(tokens) > limit:
            spans = tokens.offsets
            end = (
                min(spans[limit - 1][1], spans[limit][0], len(text) - 1) if limit else 0
            )
            text = text[:end]
            tokens = self._encode(text)
        return text, full_tokens, len(tokens)

    def _encode(self, text: str) -> Any:
        return _load_vocabulary(self.path).encode(text, add_special_tokens=False)


def create_tokenizer(name: str) -> Tokenizer:
    """Create a tokenizer by name: ``whitespace`` or ``subword:PATH``."""
    kind, _, path = name.partition(":")
    if name == "whitespace":
        return WhitespaceTokenizer()
    if kind == "subword" and path:
        return SubwordTokenizer(path)
    raise ValueError(f"unknown tokenizer {name!r}")


@functools.cache
def _load_vocabulary(path: str) -> Any:
    try:
        import tokenizers
    except ImportError as error:
        raise ImportError(
            "subword tokens need the 'subword' extra on every executor"
        ) from error
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.getenv("TOKENIZER_DIR", ""), path)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Treat special-token strings in page content as plain text.
    tokenizer.encode_special_tokens = True
    return tokenizer
