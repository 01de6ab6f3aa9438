"""Score document quality with weak supervision, using weighted votes from heuristic rules.

Each rule votes or abstains, and no single vote rejects a document. A ``LabelModel`` estimates each
rule's accuracy from the whole corpus, and a document is kept if it is more likely good than bad.
Only texts that are too short or too repetitive to score are rejected outright.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, try_divide, when

from wikiloom.llm.arrays import (
    Texts,
    make_byte_mask,
    distinct,
    apply_text_udf,
    segment_sums,
)
from wikiloom.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from wikiloom.llm.stop_words import STOP_WORDS
from wikiloom.sources.scratch import stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

_OPENING = r"[\p{Ps}\p{Pi}\"'¿¡]"
_LETTERS = r"[\pL\pM]+"
_CLOSING = r"[\p{Pe}\p{Pf}\"']"
_WORD_CLASSES = {
    "n_letter_words": r"\pL",
    "n_plain_words": rf"^{_OPENING}*{_LETTERS}([-'’]{_LETTERS})*{_CLOSING}*[.,;:!?]?{_CLOSING}*$",
    "n_shouted_words": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
}
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_sentence_lines",
    "n_exclamations",
    "n_stop_words",
    *_WORD_CLASSES,
)


def compute_signals(text: Column | str) -> Column:
    """Return a struct of the counts in ``SIGNALS``, all 0 for null or blank text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored; ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words``
    counts words covered by a word trigram that occurs more than once in the text.
    """
    return apply_text_udf(
        _count_signals, ", ".join(f"{name} long" for name in SIGNALS), text
    )


def compute_rule_votes(signals: Column) -> dict[str, Column]:
    """Return each rule's vote on a ``compute_signals`` struct. Rules abstain on a null ratio."""

    def ratio(numerator: str, denominator: str = "n_words") -> Column:
        return try_divide(signals[numerator], signals[denominator])

    symbol_ratio = ratio("n_symbols")
    stop_word_ratio = ratio("n_stop_words")
    plain_word_ratio = ratio("n_plain_words")
    sentence_ratio = ratio("n_sentence_lines", "n_lines")
    return {
        "symbols": _build_vote(bad=symbol_ratio > 0.1, good=symbol_ratio < 0.01),
        "stop_words": _build_vote(
            bad=stop_word_ratio < 0.06, good=stop_word_ratio > 0.18
        ),
        "plain_words": _build_vote(
            bad=plain_word_ratio < 0.75, good=plain_word_ratio > 0.9
        ),
        "sentence_lines": _build_vote(
            bad=sentence_ratio < 0.3, good=sentence_ratio == 1
        ),
        "letter_words": _build_vote(bad=ratio("n_letter_words") < 0.8),
        "word_length": _build_vote(bad=~ratio("word_chars").between(3, 10)),
        "shouting": _build_vote(bad=ratio("n_shouted_words") > 0.3),
        "exclamations": _build_vote(bad=ratio("n_exclamations") > 0.2),
        "duplicate_lines": _build_vote(bad=ratio("n_dup_lines", "n_lines") > 0.3),
        "repeated_phrases": _build_vote(bad=ratio("n_repeat_words") > 0.3),
    }


def assess_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id``, the ``SIGNALS``, ``base_failed``, ``kept`` and ``probability`` per row.

    ``base_failed`` is true if the text has fewer than 50 words (including null text) or over half
    of its words are in repeated trigrams. Any other row is kept if its probability of being good
    is at least ``threshold``.

    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces
    empty output.
    """
    signals_df = stage(docs.select("doc_id", compute_signals("text").alias("counts")))
    signals = col("counts")
    probability = _fit_label_model(signals_df).probability(compute_rule_votes(signals))
    return signals_df.select(
        "doc_id",
        "counts.*",
        _fails_base_rules(signals).alias("base_failed"),
        (~_fails_base_rules(signals) & (probability >= threshold)).alias("kept"),
        probability.alias("probability"),
    )


def filter_by_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept, with all their original columns.

    Signals are computed once per document and staged with the row. The text is never shuffled.
    """
    signals_df = stage(
        docs.select(struct("*").alias("row"), compute_signals("text").alias("counts"))
    )
    signals = col("counts")
    probability = _fit_label_model(signals_df).probability(compute_rule_votes(signals))
    return signals_df.filter(
        ~_fails_base_rules(signals) & (probability >= threshold)
    ).select("row.*")


def _fit_label_model(signals_df: DataFrame) -> LabelModel:
    votes = compute_rule_votes(col("counts"))
    return LabelModel.fit(
        signals_df.select(*(vote.alias(rule) for rule, vote in votes.items()))
    )


def _fails_base_rules(signals: Column) -> Column:
    n_words = signals["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * signals["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _build_vote(bad: Column, good: Column | None = None) -> Column:
    vote = when(bad, BAD)
    return (vote if good is None else vote.when(good, GOOD)).otherwise(ABSTAIN)


def _count_signals(texts: Texts) -> pa.Array:
    counts = _count_word_signals(texts) | _count_line_signals(texts)
    for name, characters in (("n_symbols", SYMBOLS), ("n_exclamations", b"!")):
        positions = np.flatnonzero(make_byte_mask(characters)[texts.data])
        counts[name] = np.diff(np.searchsorted(positions, texts.bounds))
    return pa.StructArray.from_arrays([counts[name] for name in SIGNALS], SIGNALS)


def _count_word_signals(texts: Texts) -> dict[str, np.ndarray]:
    vocabulary, word_ids, doc_indices, offsets = _dictionary_encode_non_blank(
        pc.ascii_split_whitespace(texts.strings)
    )
    word_features = {
        name: pc.match_substring_regex(vocabulary, pattern)
        for name, pattern in _WORD_CLASSES.items()
    }
    word_features["word_chars"] = pc.utf8_length(vocabulary)
    normalized_words = pc.utf8_lower(pc.ascii_rtrim(vocabulary, ".,;:"))
    word_features["n_stop_words"] = pc.is_in(
        normalized_words, pa.array(STOP_WORDS, normalized_words.type)
    )
    counts = {
        name: segment_sums(np.asarray(values)[word_ids], offsets)
        for name, values in word_features.items()
    }
    is_repeated = _repeated_window_mask(word_ids, doc_indices, len(vocabulary))
    return counts | {
        "n_words": np.diff(offsets),
        "n_repeat_words": segment_sums(is_repeated, offsets),
    }


def _count_line_signals(texts: Texts) -> dict[str, np.ndarray]:
    unique_lines, line_ids, doc_indices, offsets = _dictionary_encode_non_blank(
        pc.split_pattern(texts.strings, "\n")
    )
    first_occurrences = np.unique(
        doc_indices * len(unique_lines) + line_ids, return_index=True
    )[1]
    ends_sentence = pc.match_substring_regex(unique_lines, rf"[.!?…。]{_CLOSING}?\s*$")
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": np.diff(offsets)
        - np.bincount(doc_indices[first_occurrences], minlength=len(texts.strings)),
        "n_sentence_lines": segment_sums(np.asarray(ends_sentence)[line_ids], offsets),
    }


def _dictionary_encode_non_blank(
    lists: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the dictionary, codes, parent list indices and list offsets of non-blank strings."""
    strings = lists.flatten()
    is_non_blank = pc.and_not(
        pc.greater(pc.binary_length(strings), 0), pc.ascii_is_space(strings)
    )
    parent_indices = pc.list_parent_indices(lists).filter(is_non_blank).to_numpy()
    offsets = np.searchsorted(parent_indices, np.arange(len(lists) + 1))
    return *distinct(strings.filter(is_non_blank)), parent_indices, offsets


def _repeated_window_mask(
    word_ids: np.ndarray, doc_indices: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Flag the words covered by an n-gram that repeats within its document.

    N-grams are extended one word at a time and pruned as soon as they are unique in the document.
    """
    starts = np.flatnonzero(
        doc_indices[: 1 - REPEAT_WINDOW] == doc_indices[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = doc_indices[starts]
    for offset in range(REPEAT_WINDOW):
        _, ngram_ids = distinct(
            ngram_ids.astype(np.int64) * vocab_size + word_ids[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
