"""Tokenization and extraction of token-level and file-level features for the tagger."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wikiloom.llm.arrays import StringCache, Texts, make_byte_mask

# Relative positions of the context tokens used to predict a token's label.
CONTEXT_OFFSETS = (-5, -4, -3, -2, -1, 0, 1, 2, 3)
# Texts longer than this are tokenized one window at a time.
WINDOW_BYTES = 512 * 1024

_GAP_FEATURES = ("gap=none", "gap=space", "gap=line")
_CONTEXT_RADIUS = max(map(abs, CONTEXT_OFFSETS))
_WHITESPACE = " \t\n\v\f\r"
_LENGTH_BUCKETS = (2, 3, 4, 5, 6, 9, 13, 17, 20, 32)
_CHAR_RUN_PATTERN = re.compile(r"[0-9]+|[A-Z]+(?![a-z])|[A-Z]?[^0-9A-Z]+")
_PRONOUNCEABLE_PATTERN = re.compile(
    r"(?=[A-Z]?[a-z]{0,2}[aeiou]|[AEIOU])[A-Za-z][a-z]{3,}"
)
# Single characters and numbers below 100 repeat by chance, so they are not treated as mentions.
_TRIVIAL_TOKEN_PATTERN = re.compile(r".?|\d\d", re.DOTALL)
_NUMERIC_LITERAL_PATTERN = re.compile(r"0[xob][0-9a-fA-F]{1,16}")
_HEX_PATTERN = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_ACCENT_PATTERN = re.compile("[\u0300-\u036f]")
_TYPE_BITS = 20
# Reserved type ids: padding outside a text, and a token that follows _MIN_REPEAT_COPIES of itself.
_EDGE, _STUTTER = 0, 1
_MIN_REPEAT_COPIES = 4
# A number that follows this many others in the same layout marks the whole series as _STUTTER.
_MIN_SERIES_COPIES = 9
_OVERLAP = 2 * _MIN_SERIES_COPIES + 2
# Large odd multiplier that salts mention ids by text index, so they differ between texts.
_HASH_MULTIPLIER = 0x1E3779B97F4A7C15

# Lookup tables indexed by a character's UTF-8 lead byte. Alphabetic scripts form words; any other
# character is a token by itself.
_IS_WHITESPACE = make_byte_mask(_WHITESPACE.encode())
_IS_WORD_BYTE = np.array(
    [bytes([byte]).isalnum() or 0xC3 <= byte <= 0xE1 for byte in range(256)]
)


@dataclass(frozen=True)
class TaggingScheme:
    """The span kinds a tagger detects and the features it uses in addition to token shape.

    ``cues`` maps each word class to its lowercase, space-separated words. ``file_features`` maps
    each feature to a threshold and attributes; it is set if the fraction of a file's tokens with
    any of those attributes exceeds the threshold. ``forms`` optionally maps a kind to a regex that
    its spans must fully match to be reported.
    """

    kinds: tuple[str, ...]
    cues: Mapping[str, str]
    file_features: Mapping[str, tuple[float, tuple[str, ...]]]
    skip_edges: bool
    forms: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def cue_of(self) -> dict[str, str]:
        return {
            word: name for name, words in self.cues.items() for word in words.split()
        }


class TokenBatch(NamedTuple):
    """Tokens for a batch of texts. ``owners`` holds the index of each token's text.

    ``ends`` and ``lengths`` are in code points within that text. ``mentions`` holds an id shared by
    similar capitalised words and numbers in the same text, and 0 for other tokens.
    """

    owners: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    mentions: np.ndarray
    padded_types: np.ndarray
    files: np.ndarray

    def types_near(self, at: np.ndarray) -> list[np.ndarray]:
        """Return the type ids at each of the ``CONTEXT_OFFSETS`` from the token indices ``at``."""
        padded_indices = at + _CONTEXT_RADIUS * (self.owners[at] + 1)
        return [
            self.padded_types[padded_indices + offset] for offset in CONTEXT_OFFSETS
        ]


class FeatureTokenizer:
    """Tokenizes texts. Tokens with equal attributes share a type id, assigned in first-seen order."""

    def __init__(self, scheme: TaggingScheme):
        self._scheme = scheme
        self.types: dict[tuple[str, ...], int] = {
            ("edge",): _EDGE,
            ("stutter",): _STUTTER,
        }
        self._describe_all = StringCache(
            lambda pieces: map(self._describe, pieces), pa.int64()
        )

    def read(self, texts: Texts) -> TokenBatch:
        is_long = len(texts.strings) == 1 and len(texts.data) > WINDOW_BYTES
        columns = self._windows(texts) if is_long else self._cut(texts)[1:]
        text_indices, ends, lengths, mention_ids, types = columns
        bounds = np.array([0, len(types)])
        if len(texts.strings) != 1:
            bounds = np.searchsorted(text_indices, np.arange(len(texts.strings) + 1))
            mention_ids = (mention_ids + text_indices * _HASH_MULTIPLIER) * (
                mention_ids != 0
            )
        padded_types = np.insert(types, np.repeat(bounds, _CONTEXT_RADIUS), _EDGE)
        return TokenBatch(
            text_indices,
            ends,
            lengths,
            mention_ids,
            padded_types,
            self._file_features(types, bounds),
        )

    def _windows(self, text: Texts) -> tuple[np.ndarray, ...]:
        """Apply ``_cut`` to one long text window by window, retaining only 18 bytes per token.

        The overlap covers every token a type can depend on, so the result matches a single pass.
        """
        dtypes = (np.int32, np.int32, np.int64, np.int16)
        columns = [np.zeros(len(text.data), dtype) for dtype in dtypes]
        start, char_offset, num_written, emit_start, window_size = (
            0,
            0,
            0,
            0,
            WINDOW_BYTES,
        )
        while True:
            end = start + window_size
            while end < len(text.data) and text.data[end] & 0xC0 == 0x80:
                end += 1
            data = text.data[start:end]
            is_last = end >= len(text.data)
            window = text._replace(data=data, bounds=np.array([0, len(data)]))
            byte_ends, _, ends, *other_columns = self._cut(window)
            emit_end = len(ends) if is_last else len(ends) - _OVERLAP
            if emit_end <= _OVERLAP and not is_last:
                window_size *= 2
                continue
            for column, values in zip(
                columns, (ends + char_offset, *other_columns), strict=True
            ):
                column[num_written : num_written + emit_end - emit_start] = values[
                    emit_start:emit_end
                ]
            num_written += emit_end - emit_start
            if is_last:
                return np.broadcast_to(0, num_written), *(
                    column[:num_written] for column in columns
                )
            last_consumed = emit_end - _OVERLAP - 1
            emit_start = _OVERLAP
            window_size = WINDOW_BYTES
            start = start + byte_ends[last_consumed]
            char_offset = char_offset + ends[last_consumed]

    def _cut(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Return each token's byte end, text index, code point end and length, mention id and type.

        A piece is a token with its leading whitespace. Features are computed once per distinct piece.
        """
        byte_offsets = np.flatnonzero(np.append(texts.data & 0xC0 != 0x80, True))
        text_starts = np.searchsorted(byte_offsets, texts.bounds)
        lead_bytes = texts.data[byte_offsets[:-1]]
        in_word = _IS_WORD_BYTE[lead_bytes]
        is_non_space = ~_IS_WHITESPACE[lead_bytes]
        is_boundary = np.append(False, is_non_space)
        is_boundary[1:-1] &= ~(in_word[:-1] & in_word[1:])
        is_boundary[text_starts] = True
        split_points = np.flatnonzero(is_boundary)
        strings, piece_ids = texts.cut(byte_offsets[split_points])
        is_token = is_non_space[split_points[1:] - 1]
        ends = split_points[1:][is_token]
        piece_ids = piece_ids[is_token]
        bounds = np.searchsorted(ends, text_starts, "right")
        text_indices = np.repeat(np.arange(len(texts.strings)), np.diff(bounds))
        packed_features = self._describe_all(strings).to_numpy()[piece_ids]
        mention_ids = packed_features >> _TYPE_BITS
        types = packed_features & (1 << _TYPE_BITS) - 1
        # To detect series, treat all numbers with the same leading gap as the same piece.
        gap_ids = [
            (
                _GAP_FEATURES.index(attributes[0]) + 1
                if "shape=digits" in attributes
                else 0
            )
            for attributes in self.types
        ]
        number_gaps = np.array(gap_ids, np.int8)[types]
        series_keys = np.where(number_gaps, -number_gaps, piece_ids)
        for period in (1, 2):
            types[
                _find_repeated_tokens(
                    piece_ids, text_indices, period, _MIN_REPEAT_COPIES
                )
            ] = _STUTTER
            series_ends = _find_repeated_tokens(
                series_keys, text_indices, period, _MIN_SERIES_COPIES
            )
            series_ends = series_ends[number_gaps[series_ends] > 0]
            for lag in range(period * _MIN_SERIES_COPIES + 1):
                types[series_ends - lag], mention_ids[series_ends - lag] = _STUTTER, 0
        lengths = pc.utf8_length(pc.ascii_ltrim_whitespace(strings)).to_numpy()[
            piece_ids
        ]
        return (
            byte_offsets[ends],
            text_indices,
            ends - text_starts[text_indices],
            lengths,
            mention_ids,
            types,
        )

    def _file_features(self, types: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one feature row per text. The first feature is a constant bias term."""
        features = [np.ones(len(bounds) - 1, bool)]
        for threshold, attributes in self._scheme.file_features.values():
            has_attribute = np.array(
                [
                    not set(attributes).isdisjoint(type_attributes)
                    for type_attributes in self.types
                ]
            )
            match_counts = np.diff(
                np.searchsorted(np.flatnonzero(has_attribute[types]), bounds)
            )
            features.append(match_counts > threshold * np.diff(bounds))
        return np.array(features, np.float32).T

    def _describe(self, piece: str) -> int:
        token = piece.lstrip(_WHITESPACE)
        gap = "none" if token == piece else "line" if "\n" in piece else "space"
        shape = _token_shape(token)
        # In a camelCase identifier such as dbPassword, the last segment carries the meaning.
        word = _CHAR_RUN_PATTERN.findall(token)[-1] if shape == "camel" else token
        cue = self._scheme.cue_of.get(word.lower())
        # The length of a capitalised word does not help predict whether it is a name.
        length = 0 if shape == "title" else bisect_right(_LENGTH_BUCKETS, len(token))
        attributes = _token_attributes(gap, shape, length, cue)
        is_entity_candidate = (
            shape != "lower" and not cue and not _TRIVIAL_TOKEN_PATTERN.fullmatch(token)
        )
        is_mention = self._scheme.skip_edges and is_entity_candidate
        mention_id = (
            xxhash.xxh64_intdigest(_normalize_token(token)) >> _TYPE_BITS + 1
            if is_mention
            else 0
        )
        return mention_id << _TYPE_BITS | self.types.setdefault(
            attributes, len(self.types)
        )


def _find_repeated_tokens(
    piece_ids: np.ndarray, text_indices: np.ndarray, period: int, min_copies: int
) -> np.ndarray:
    """Return the indices of tokens that follow ``min_copies`` repeats of a ``period``-token pattern."""
    lookback = period * min_copies
    indices = lookback + np.flatnonzero(piece_ids[lookback:] == piece_ids[:-lookback])
    for lag in range(lookback - period + 1):
        indices = indices[piece_ids[indices - lag] == piece_ids[indices - lag - period]]
    return indices[text_indices[indices] == text_indices[indices - lookback]]


@cache
def _token_attributes(
    gap: str, shape: str, length: int, cue: str | None
) -> tuple[str, ...]:
    base_attributes = (
        f"gap={gap}",
        f"shape={shape}",
        f"gap={gap},{shape}",
        f"length={length},{shape}",
    )
    return (
        (*base_attributes, f"cue={cue}", f"cue={cue},{shape}")
        if cue
        else base_attributes
    )


def _token_shape(token: str) -> str:
    if token.isalpha():
        if token.islower():
            return "lower"
        if token.istitle():
            return "title"
        if token.isupper():
            return "upper"
    elif token.isdigit():
        return "digits"
    if len(token) == 1:
        return token if token.isascii() else "sign"
    if _NUMERIC_LITERAL_PATTERN.fullmatch(token):
        return "numeral"
    if _HEX_PATTERN.fullmatch(token):
        return "hex"
    runs = _CHAR_RUN_PATTERN.findall(token)
    pronounceable_chars = sum(map(len, _PRONOUNCEABLE_PATTERN.findall(token)))
    if (
        len(runs) > 3
        and len(token) < 4 * len(runs)
        and 2 * pronounceable_chars < len(token)
    ):
        return "random"
    return (
        "alphanumeric"
        if any(map(str.isdigit, runs))
        else "camel" if len(runs) > 1 else "other"
    )


def _normalize_token(token: str) -> bytes:
    """Case-fold the token and strip accents, so that similar mentions share a key."""
    return _ACCENT_PATTERN.sub(
        "", unicodedata.normalize("NFD", token.casefold())
    ).encode()
