"""Detect and redact sensitive spans in documents using regex rules and a tagger."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    sha2,
    size,
    struct,
    transform,
)

from wikiloom.llm.arrays import Texts, iter_text_slices, sanitize_text
from wikiloom.llm.tagger import Decoder, Span, Tagger

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, base: boolean>>"
_ARROW_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "base": pa.bool_()}
)

Finding = tuple[str, int, int, bool]


@dataclass(frozen=True)
class RegexRule:
    """Finds the leftmost non-overlapping matches of an ASCII pattern, filtered by ``accepts``.

    ``hint`` is a linear-time prefilter pattern that must occur in every text with an accepted
    match; other texts are skipped. ``guard`` is an optional assertion that a match begins at the
    start of a character run. It is not applied directly after a match, so it reduces backtracking
    without changing the result.
    """

    kind: str
    pattern: str
    hint: str
    accepts: Callable[[re.Match], bool] = bool
    guard: str = ""

    def spans(self, text: str) -> Iterator[Span]:
        plain_regex, guarded_regex = (
            re.compile(guard + self.pattern, re.ASCII) for guard in ("", self.guard)
        )
        pos = 0
        while match := plain_regex.match(text, pos) or guarded_regex.search(text, pos):
            pos = match.end()
            if self.accepts(match):
                yield self.kind, *match.span()


@dataclass(frozen=True)
class Scanner:
    """Combines regex rules with a tagger. Rule spans are always kept; the tagger adds uncovered ones."""

    rules: Sequence[RegexRule]
    tagger: Tagger

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for every row, without a shuffle. A null text has no spans.

        Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``base``
        flag that is true for rule matches. Spans are sorted by start, then by rule order, with
        tagger spans last.

        Duplicate rows and null ids are preserved, and other columns are ignored. Empty input
        produces empty output.
        """

        def to_span_array(_: Texts, findings: list[list[Finding]]) -> pa.Array:
            return pa.array(findings, pa.list_(_ARROW_SPAN_TYPE))

        return docs.select(
            "doc_id", self._column(to_span_array, _SPANS_SCHEMA).alias("spans")
        )

    def redact(self, docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
        """Replace each group of overlapping spans in ``text`` with ``placeholder``, keeping all rows.

        A null text stays null. If ``n_chars`` is present, it is recomputed for redacted rows.
        """

        def redact_batch(texts: Texts, findings: list[list[Finding]]) -> pa.Array:
            redacted_texts = (
                _replace(text.as_py(), spans, placeholder) if spans else None
                for text, spans in zip(texts.strings, findings, strict=True)
            )
            return pa.array(redacted_texts, pa.string())

        redacted_df = docs.select(
            struct("*").alias("row"), self._column(redact_batch, "string").alias("new")
        )
        row = col("row").withField("text", coalesce("new", "row.text"))
        if "n_chars" in docs.columns:
            length = F.length("new").cast(docs.schema["n_chars"].dataType)
            row = row.withField("n_chars", coalesce(length, "row.n_chars"))
        return redacted_df.select(row.alias("row")).select("row.*")

    def find(self, texts: Texts, decoder: Decoder) -> list[list[Finding]]:
        findings: list[list[Finding]] = [[] for _ in range(len(texts.strings))]
        for rule in self.rules:
            for text_index in np.flatnonzero(
                pc.match_substring_regex(texts.strings, rule.hint)
            ):
                findings[text_index] += [
                    (*span, True)
                    for span in rule.spans(texts.strings[text_index].as_py())
                ]
        return [
            _merge_spans(rule_spans, tagger_spans)
            for rule_spans, tagger_spans in zip(
                findings, decoder.spans(texts), strict=True
            )
        ]

    def _column(
        self, build_output: Callable[[Texts, list], pa.Array], return_type: str
    ) -> Column:
        def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(self.tagger)
            for batch in batches:
                for texts in iter_text_slices(batch):
                    yield build_output(texts, self.find(texts, decoder))

        return arrow_udf(scan_batches, return_type)(sanitize_text("text"))


def summarize_spans(scanned_df: DataFrame, rules: Sequence[RegexRule]) -> DataFrame:
    """Flatten scan results into an ``n_<kind>`` count per rule, ``base_sha256`` and ``spans``.

    ``spans`` lists all spans as comma-separated ``kind:start:end``. ``base_sha256`` hashes the same
    format for rule spans only, so it does not change when the tagger is retrained.
    """

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(rule_spans, lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    rule_spans = F.filter("spans", lambda span: span.base)
    return scanned_df.select(
        "doc_id",
        *(count_spans(rule.kind) for rule in rules),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def _merge_spans(rule_spans: list[Finding], tagger_spans: list[Span]) -> list[Finding]:
    merged, max_end = [], 0
    for span in sorted(
        rule_spans + [(*span, False) for span in tagger_spans], key=lambda span: span[1]
    ):
        _, _, end, is_rule_span = span
        if is_rule_span or end > max_end:
            merged.append(span)
            max_end = max(max_end, end)
    return merged


def _replace(text: str, spans: list[Finding], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
