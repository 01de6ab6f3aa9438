"""Tokenize the same texts with both a byte-level BPE and a SentencePiece BPE."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wikiloom.llm import arrays
from wikiloom.llm.arrays import StringCache, Texts, segment_sums
from wikiloom.llm.token_ids import (
    PROBE_TEXT,
    resolve_tokenizer_path,
    find_word_boundaries,
)

# Bytes that byte-level BPE maps to themselves. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD_BATCH_SIZE = 2048


class TokenBatch(NamedTuple):
    """Concatenated token ``ids``, per-text ``bounds`` and per-token end byte offsets (``ends``)."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


class EncodedPair(NamedTuple):
    """Both tokenizations. ``faithful`` flags texts that round-trip in both; others get no ids."""

    a: TokenBatch
    b: TokenBatch
    faithful: np.ndarray


@dataclass(frozen=True)
class TokenizerPair:
    """A ``tokenizers`` file and a SentencePiece model, absolute or relative to ``TOKENIZER_DIR``.

    Input texts must include the leading space that SentencePiece would add. No special tokens are
    added, and special-token strings in the input are treated as plain text.
    """

    a: str
    b: str

    def __post_init__(self):
        object.__setattr__(self, "a", resolve_tokenizer_path(self.a))
        object.__setattr__(self, "b", resolve_tokenizer_path(self.b))

    def sizes(self) -> tuple[int, int]:
        """Return the size of each vocabulary."""
        return tuple(map(len, _get_encoder(self).spellings))

    def encode(self, texts: Texts) -> Iterator[EncodedPair]:
        """Encode all texts in one batch, or one long text in slices split at shared boundaries."""
        encoder, start, slice_size = _get_encoder(self), 0, arrays.SLICE_BYTES

        def slice_text(end: int) -> Texts:
            return texts._replace(
                data=texts.data[start:end], bounds=np.array([0, end - start])
            )

        while len(texts.strings) == 1 and start + slice_size < len(texts.data):
            if last_boundary := encoder.cuts(slice_text(start + slice_size))[-2]:
                yield encoder.encode(slice_text(start + last_boundary))
                start, slice_size = start + last_boundary, arrays.SLICE_BYTES
            else:
                slice_size *= 2
        yield encoder.encode(slice_text(len(texts.data)) if start else texts)


class _Encoder:
    """Tokenizes each distinct word once, or whole texts if splitting changes the probe's ids."""

    def __init__(self, pair: TokenizerPair):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_file(pair.a)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=pair.b)
        self._lead = len(self._b.encode("\n"))
        self.spellings = _byte_level_token_bytes(self._a), _sentencepiece_token_bytes(
            self._b
        )
        self._lengths = [
            np.array([len(token) for token in vocab]) for vocab in self.spellings
        ]
        # SentencePiece does not pre-tokenize, so derive safe split points from its vocabulary.
        self._separable = np.ones((256, 256), bool)
        for piece in self.spellings[1]:
            self._separable[list(piece[:-1]), list(piece[1:])] = False
        ids_type = pa.list_(pa.int32())
        self._ids_of = StringCache(
            self._tokenize, pa.struct({"a": ids_type, "b": ids_type})
        )
        probe_texts = [f" {PROBE_TEXT}"]
        encoded_probe = self.encode(Texts.of(pa.array(probe_texts)))
        if [(encoded_probe.a.ids.tolist(), encoded_probe.b.ids.tolist())] != list(
            self._tokenize(probe_texts)
        ):
            self._separable[:] = False

    def cuts(self, texts: Texts) -> np.ndarray:
        offsets = find_word_boundaries(texts)
        can_split = np.ones(len(offsets), bool)
        can_split[1:-1] = self._separable[
            texts.data[offsets[1:-1] - 1], texts.data[offsets[1:-1]]
        ]
        can_split[np.searchsorted(offsets, texts.bounds)] = True
        return offsets[can_split]

    def encode(self, texts: Texts) -> EncodedPair:
        split_offsets = self.cuts(texts)
        words, word_indices = texts.cut(split_offsets)
        encoded_words = self._ids_of(words)
        text_bounds = np.searchsorted(split_offsets, texts.bounds)
        is_lossless = (
            segment_sums(np.array(encoded_words.is_null())[word_indices], text_bounds)
            == 0
        )
        word_indices = word_indices[np.repeat(is_lossless, np.diff(text_bounds))]
        text_bounds = np.append(0, np.cumsum(np.diff(text_bounds) * is_lossless))
        token_batches = []
        for tokenizer_index, token_lengths in enumerate(self._lengths):
            ids_by_word = encoded_words.field(tokenizer_index).take(word_indices)
            ids = ids_by_word.flatten().to_numpy()
            bounds = ids_by_word.offsets.to_numpy()[text_bounds]
            token_batches.append(TokenBatch(ids, bounds, token_lengths[ids].cumsum()))
        return EncodedPair(*token_batches, is_lossless)

    def _tokenize(
        self, words: list[str]
    ) -> Iterator[tuple[list[int], list[int]] | None]:
        decode_a, decode_b = (vocab.__getitem__ for vocab in self.spellings)
        for batch_start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[batch_start : batch_start + _WORD_BATCH_SIZE]
            batch_ids_a = (
                encoding.ids
                for encoding in self._a.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )
            for word, ids_a, ids_b in zip(
                batch, batch_ids_a, self._pieces(batch), strict=True
            ):
                is_lossless = (
                    b"".join(map(decode_a, ids_a))
                    == b"".join(map(decode_b, ids_b))
                    == word.encode()
                )
                yield (ids_a, ids_b) if is_lossless else None

    def _pieces(self, words: list[str]) -> Iterator[list[int]]:
        """Encode words with SentencePiece, compensating for its dummy prefix space.

        The dummy prefix replaces a word's leading space. Other words get a newline prepended to
        separate them from the prefix, and the extra leading ids are dropped.
        """
        space_flags = [word[0] == " " and len(word) > 1 for word in words]
        inputs = [
            word[1:] if has_space else f"\n{word}"
            for word, has_space in zip(words, space_flags, strict=True)
        ]
        for ids, has_space in zip(
            self._b.encode(inputs, num_threads=1), space_flags, strict=True
        ):
            yield ids if has_space else ids[self._lead :]


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    codepoint_to_byte = dict(enumerate(non_printable, 256))
    tokens = map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
    return [
        (token or "").translate(codepoint_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = (
        model.id_to_piece(id_).replace(_SENTENCEPIECE_SPACE, " ")
        for id_ in range(len(model))
    )
    return [
        bytes.fromhex(piece[3:5]) if model.is_byte(id_) else piece.encode()
        for id_, piece in enumerate(pieces)
    ]


@lru_cache(maxsize=1)
def _get_encoder(pair: TokenizerPair) -> _Encoder:
    return _Encoder(pair)
