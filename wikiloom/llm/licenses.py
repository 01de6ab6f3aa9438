"""Finding licence notices with a trained paragraph classifier, in SQL functions alone.

Every paragraph is scored by a ``LicenseModel``, whose classes include "unknown". A predicted family
stands only if the paragraph has most of a sentence of that licence's text, or most of one of its
names where a licence is granted. A document's licence is the family with most such evidence. The
model is a few hundred weights inside the query, so the scan is one pass with no shuffle and no
join.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    coalesce,
    concat,
    concat_ws,
    element_at,
    exp,
    from_json,
    get,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from wikiloom.llm.license_model import LicenseModel, default_model, word_pairs
from wikiloom.llm.license_notices import LICENSE_NAMES, UNKNOWN, LICENSE_EXCERPTS
from wikiloom.operators.relational import with_columns_evaluated_once

# A blank line, or a line break at the end of a sentence. Other breaks only wrap a paragraph.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)\s*+"
_WORD = r"[\p{L}\p{N}]+"

# The words that grant a licence, those that deny a grant, and those that make a text a sentence.
_GRANT = (
    r"(?:licen[sc]ed|released|distributed|published|available|provided|offered|comes|is)\W++under"
    r"(?:\W++the\W++terms)?|under\W++the\W++terms|licen[sc]ed|licen[sc]e(?:\W++identifier)?"
    r"[\"' ]*+[:=]|(?:governed|covered)\W++by|subject\W++to\W++the"
)
_NEGATION = r"\b(?:not|never|no longer|nor|cannot)|n['’]t"
NEGATED_GRANT = rf"(?:{_NEGATION})(?:\s++\w++){{0,2}}?\s++(?:{_GRANT})"
GRANT_CLAUSE = (
    rf"\b(?:\w++\W++){{0,3}}?(?:{_GRANT})(?:(?:[^\w.;!?]|\.(?= ?\d))*+\w++){{0,16}}"
)
_SENTENCE_MARKERS = (
    r"(?<!\A)\b(?:the|an?|and|or|of|is|are|was|to|in|on|for|with)\b|\b(?:we|i|not)\b"
)
TITLE_LINES = rf"\A(?:(?![^\n]*?(?:{_SENTENCE_MARKERS}))[^\n]++\n?){{0,4}}"
# A document's first paragraph is its title or its header, and counts this many times.
OPENING_WEIGHT = 4

Templates = Mapping[str, Sequence[str]]


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel | None = None,
    wording: Templates = LICENSE_EXCERPTS,
    names: Templates = LICENSE_NAMES,
    min_probability: float = 0.5,
    min_containment: float = 0.7,
) -> DataFrame:
    """For every row ``doc_id``, ``license``, ``probability``, ``containment`` and ``notices``.

    ``notices`` has the confirmed paragraphs in order: their ``paragraph`` number from 0,
    ``family``, ``probability``, ``containment``, the share of a template's word pairs that they
    have, and ``evidence``, the number of those pairs times the probability. The licence is the
    family with most evidence in all, but a mere reservation of rights yields to any other. The
    other columns describe its strongest notice, the first on a tie. Without a notice, as for a null
    text, they are "unknown" and nulls.

    Repeated rows and null ids each get their row, other columns are ignored, and no rows give none.
    """
    model = model or default_model()

    def confirmed(
        paragraph: Column, grams: Column, number: Column, predicted: Column
    ) -> Column:
        family = predicted["family"]
        probability = predicted["probability"]
        quoted = _best_template_match(grams, wording, family, min_containment)
        named = _let(
            _extract_ngrams(_extract_grant_clauses(paragraph)),
            lambda granted: _best_template_match(
                granted, names, family, min_containment
            ),
        )

        def notice(match: Column) -> Column:
            weight = when(number == 0, OPENING_WEIGHT).otherwise(1)
            return struct(
                number.alias("paragraph"),
                family.alias("family"),
                probability.alias("probability"),
                match["containment"].alias("containment"),
                (match["pairs"] * probability * weight).alias("evidence"),
            )

        is_claimed = (probability >= min_probability) & (family != UNKNOWN)
        return when(is_claimed, _let(greatest(quoted, named), notice))

    def examine(paragraph: Column, number: Column) -> Column:
        return _let(
            _extract_ngrams(paragraph),
            lambda grams: _let(
                _predict_family(model, grams),
                lambda best: confirmed(paragraph, grams, number, best),
            ),
        )

    def standing(family: Column) -> Column:
        akin = F.filter("notices", lambda notice: notice.family == family)
        in_all = aggregate(akin["evidence"], lit(0.0), lambda total, more: total + more)
        strongest = array_min(
            transform(akin, lambda n: struct(-n.evidence, n.alias("notice")))
        )
        return struct(
            family == "proprietary", -in_all, strongest.notice.alias("notice")
        )

    paragraphs = split(coalesce("text", lit("")), PARAGRAPH_BREAK)
    notices = F.filter(
        transform(paragraphs, examine), lambda n: n.containment.isNotNull()
    )
    best = array_min(transform(array_distinct("notices.family"), standing))["notice"]
    return with_columns_evaluated_once(
        docs.select("doc_id", "text"), notices=notices
    ).select(
        "doc_id",
        coalesce(best.family, lit(UNKNOWN)).alias("license"),
        best.probability.alias("probability"),
        best.containment.alias("containment"),
        "notices",
    )


def _extract_grant_clauses(paragraph: Column) -> Column:
    """Opening lines that are no sentences, and the words around each grant that is not denied."""
    text = regexp_replace(lower(paragraph), NEGATED_GRANT, "not")
    grants = regexp_extract_all(text, lit(GRANT_CLAUSE), 0)
    return concat_ws(" and ", regexp_extract(text, TITLE_LINES, 0), grants)


def _extract_ngrams(paragraph: Column) -> Column:
    def with_pairs(words: Column) -> Column:
        return concat(
            words,
            transform(
                words, lambda word, at: concat(word, lit(" "), get(words, at + 1))
            ),
        )

    normalised = replace(lower(paragraph), lit("licenc"), lit("licens"))
    return _let(regexp_extract_all(normalised, lit(_WORD), 0), with_pairs)


def _predict_family(model: LicenseModel, grams: Column) -> Column:
    """The most probable ``family`` and its ``probability``."""
    weights = _nested_literal(model.weights, "map<string, array<double>>")
    weighted = array_distinct(
        F.filter(grams, lambda gram: gram.isin(list(model.weights)))
    )

    def add(scores: Column, gram: Column) -> Column:
        return zip_with(scores, weights[gram], lambda score, weight: score + weight)

    def most_probable(scores: Column) -> Column:
        top = array_max(scores)
        total = aggregate(
            scores, lit(0.0), lambda so_far, score: so_far + exp(score - top)
        )
        family = element_at(
            lit(model.families), array_position(scores, top).cast("int")
        )
        return struct(family.alias("family"), (1 / total).alias("probability"))

    return aggregate(
        weighted, _nested_literal(model.bias, "array<double>"), add, most_probable
    )


def _best_template_match(
    grams: Column, templates: Templates, family: Column, least: float
) -> Column:
    """The shared ``pairs`` and the ``containment`` of the family's best template that is met."""
    pairs = {
        name: [word_pairs(text) for text in texts] for name, texts in templates.items()
    }

    def match(template: Column) -> Column:
        shared = size(array_intersect(template, grams))
        containment = try_divide(shared, size(template))
        return struct(shared.alias("pairs"), containment.alias("containment"))

    own = try_element_at(
        _nested_literal(pairs, "map<string, array<array<string>>>"), family
    )
    return array_max(F.filter(transform(own, match), lambda m: m.containment >= least))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is mentioned."""
    return transform(array(value), use)[0]


def _nested_literal(value: object, data_type: str) -> Column:
    """A nested constant as one node of the plan."""
    return from_json(lit(json.dumps(value)), data_type)
