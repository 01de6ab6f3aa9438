"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wikiloom.llm.arrays import StringCache, Texts, make_byte_mask

# DataFrames store a token id sequence as a binary value of little-endian uint32 integers.
ID = np.dtype("<u4")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PUNCTUATION = b'!"#$%&)*,.:;?'
_LETTERS = make_byte_mask(string.ascii_letters.encode())
_STARTS_WORD = ~make_byte_mask([*range(33), *_SPACE_LEAD_BYTES])
_FOLLOWS_WORD = make_byte_mask(_PUNCTUATION)
_PIECE_BATCH_SIZE = 64
PROBE_TEXT = "Of the 12 345 words, it's   in the\n\n first line . \t Déjà vu, ΟΔΟΣ.\nAnd so: 'd !"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file available on every executor, and the end-of-document token id.

    A relative ``file`` is resolved against ``TOKENIZER_DIR``.
    """

    file: str
    end_id: int

    def __post_init__(self):
        object.__setattr__(self, "file", resolve_tokenizer_path(self.file))

    def largest_id(self) -> int:
        return max(_get_encoder(self.file).largest_id, self.end_id)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the text offsets."""
        return _get_encoder(self.file).encode(texts, self.end_id)


def resolve_tokenizer_path(file: str) -> str:
    return (
        file if os.path.isabs(file) else os.path.join(os.environ["TOKENIZER_DIR"], file)
    )


def find_word_boundaries(
    texts: Texts,
    starts_word: np.ndarray = _STARTS_WORD,
    follows_word: np.ndarray = _FOLLOWS_WORD,
) -> np.ndarray:
    """Return byte offsets of text bounds, whitespace before a word and punctuation after one."""
    data = texts.data
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    space_offsets = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary[space_offsets] = starts_word[data[space_offsets + 1]]
    is_boundary[texts.bounds[1:] - 1] = False
    punct_offsets = (
        np.flatnonzero((data[1:] > ord(" ")) & (data[1:] <= max(_PUNCTUATION))) + 1
    )
    is_boundary[punct_offsets] = (
        follows_word[data[punct_offsets]] & _LETTERS[data[punct_offsets - 1]]
    )
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def ids_to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive bounds into one binary value."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


class _Encoder:
    """Tokenizes each distinct word once and caches the result.

    Texts are split at the whitespace before a word, and between a word and trailing punctuation.
    Byte-level and word-level BPE tokens never span these boundaries. If splitting changes the ids
    of ``PROBE_TEXT``, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, file: str):
        # Each task has one core, which the library's thread pool would oversubscribe.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_file(file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.largest_id = max(tokenizer.get_vocab().values())
        added_tokens = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = _STARTS_WORD & ~make_byte_mask(
            token[0] for token in added_tokens
        )
        self._follows_word = _FOLLOWS_WORD & ~make_byte_mask(b"".join(added_tokens))
        # Text between added tokens is encoded independently, so one call can batch many pieces.
        self._separator = f"\0{uuid.uuid4().hex[:12]}"
        tokenizer.add_special_tokens([self._separator])
        self._ids_of = StringCache(self._tokenize, pa.large_binary())
        probe_ids, _ = self.encode(Texts.of(pa.array([PROBE_TEXT])), 0)
        if [probe_ids[:-1].tobytes()] != list(self._tokenize([PROBE_TEXT])):
            self._starts_word[:] = self._follows_word[:] = False

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        split_offsets = find_word_boundaries(
            texts, self._starts_word, self._follows_word
        )
        words, word_indices = texts.cut(split_offsets)
        end_token = pa.array([np.array(end_id, ID).tobytes()], pa.large_binary())
        text_bounds = np.searchsorted(split_offsets, texts.bounds)
        indices_with_end = np.insert(word_indices, text_bounds[1:], len(words))
        _, offsets, data = (
            pa.concat_arrays([self._ids_of(words), end_token])
            .take(indices_with_end)
            .buffers()
        )
        byte_offsets = np.frombuffer(offsets, np.int64, len(indices_with_end) + 1)
        bounds = byte_offsets[text_bounds + np.arange(len(text_bounds))] // ID.itemsize
        return np.frombuffer(data, ID, bounds[-1]), bounds

    def _tokenize(self, pieces: list[str]) -> Iterator[bytes]:
        separator_id = self._tokenizer.token_to_id(self._separator)
        for batch_start in range(0, len(pieces), _PIECE_BATCH_SIZE):
            joined = self._separator.join(
                pieces[batch_start : batch_start + _PIECE_BATCH_SIZE]
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [joined], add_special_tokens=False
            )
            ids = np.array([separator_id, *encoding.ids, separator_id], ID)
            id_bytes, separator_offsets = (
                ids.tobytes(),
                np.flatnonzero(ids == separator_id) * ID.itemsize,
            )
            yield from [
                id_bytes[start + ID.itemsize : end]
                for start, end in pairwise(separator_offsets.tolist())
            ]


@lru_cache(maxsize=1)
def _get_encoder(file: str) -> _Encoder:
    return _Encoder(file)
