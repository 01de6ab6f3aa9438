"""Extract plain text, sections and links from HTML and wiki storage markup."""

import html
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    substring_index,
    transform,
    when,
)

from wikiloom.functions.text import SPACE, null_to_empty, strip

# Block-level tags whose closing tag separates words, and the replacement for an opening <li> tag.
_BLOCK_TAGS = "p|div|h[1-6]|li|tr|td|th|table|blockquote"
_BULLET = "- "

# No valid code point has eight or more decimal digits, ignoring leading zeros.
_LONG_DECIMAL_ENTITY = re.compile("&#([0-9]{8,})")
# Two or more whitespace characters, or a single tab, line feed or non-breaking space.
_COLLAPSIBLE_WHITESPACE = rf"{SPACE}(?:{SPACE}++|(?<=[\t\n\xA0]))"
_SECTION_START = f"(?i)(?=<h[1-6](?:>|{SPACE}))"
_THROUGH_HEADING_END = r"(?is)\A.*?</h[1-6]>"
_THROUGH_NEXT_CDATA = r"(?s)\G((?:[^<]++|<(?!!\[CDATA\[))*+)<!\[CDATA\[(.*?)\]\]>"
_UNCLOSED_TAG_MARKER = "never-closed:"
_PAGE_LINK = 'href="/wiki/pages/([0-9]+)'


def html_to_text(markup: Column) -> Column:
    """Convert markup to one line of text: strip tags, decode entities once, collapse whitespace.

    Tags are detected by their angle brackets alone, so script content is retained and malformed
    markup never raises an error. Null input returns an empty string.
    """
    return nested_html_to_text(markup, depth=0)


def nested_html_to_text(markup: Column, depth: int) -> Column:
    """Apply ``html_to_text`` to every string in arrays nested ``depth`` levels deep."""
    decode_udf = arrow_udf(_decode_entities, "array<" * depth + "string" + ">" * depth)
    return _transform_at_depth(
        decode_udf(_transform_at_depth(markup, depth, _strip_tags)),
        depth,
        _collapse_whitespace,
    )


def extract_cdata_sections(markup: Column) -> Column:
    """Extract the content of every closed CDATA section."""
    return regexp_extract_all(markup, lit(_THROUGH_NEXT_CDATA), 2)


def strip_cdata(markup: Column) -> Column:
    return regexp_replace(markup, _THROUGH_NEXT_CDATA, "$1")


def elements(markup: Column, *tag_names: str) -> Column:
    """Extract the named elements in order, each from its opening tag to the next closing tag.

    Matching is case-insensitive, and unclosed opening tags are skipped.
    """
    for name in tag_names:
        # Mask opening tags after the last closing tag, or each would scan to the end of the input.
        unclosed_pattern = (
            rf"(?is)\G((?:\A.*</{name}{SPACE}*+>)?+(?:[^<]++|<(?!{name}))*+)<"
        )
        markup = regexp_replace(markup, unclosed_pattern, f"$1<{_UNCLOSED_TAG_MARKER}")
    element_pattern = (
        rf"(?is)<({'|'.join(tag_names)})(?=[/>]|{SPACE})[^>]*+>.*?</\1{SPACE}*+>"
    )
    matches = regexp_extract_all(markup, lit(element_pattern), 0)
    return transform(
        matches,
        lambda element: F.replace(element, lit(f"<{_UNCLOSED_TAG_MARKER}"), lit("<")),
    )


def split_at_headings(markup: Column) -> Column:
    """Split the markup before each heading. The first section has no heading and may be empty."""
    # Prepend a space so that a heading at the very start also produces a split.
    return split(concat(lit(" "), null_to_empty(markup)), _SECTION_START)


def extract_heading_markup(section: Column) -> Column:
    """Extract a section's markup up to and including its first closing heading tag, or null."""
    return regexp_substr(section, lit(_THROUGH_HEADING_END))


def extract_linked_page_ids(markup: Column) -> Column:
    """Extract the target ID of every link to a wiki page, including duplicates."""
    return regexp_extract_all(null_to_empty(markup), lit(_PAGE_LINK), 1)


def shorten_numeric_entities(text: str) -> str:
    """Shorten decimal entities to fit Python's int conversion limit, preserving how they decode."""
    return _LONG_DECIMAL_ENTITY.sub(
        lambda match: "&#0" + match[1].lstrip("0")[:8], text
    )


def _strip_tags(markup: Column) -> Column:
    text = regexp_replace(
        null_to_empty(markup), f"(?i)<(?:br{SPACE}*+/?|/(?:{_BLOCK_TAGS}))>", " "
    )
    return _replace_tags(_replace_tags(text, "[Ll][Ii]", _BULLET), "[^>]", " ")


def _replace_tags(markup: Column, prefix_pattern: str, replacement: str) -> Column:
    """Replace every tag whose content starts with ``prefix_pattern``, in linear time.

    An unanchored regex would scan to the end of the input from every "<" with no ">" after it.
    Such inputs use a regex anchored to the previous match, which stops at the first unclosed "<".
    """
    tag_pattern = f"<{prefix_pattern}[^>]*+>"
    anchored_pattern = rf"\G((?:[^<]++|<(?!{prefix_pattern}))*+){tag_pattern}"

    def replace(text: Column) -> Column:
        has_unclosed = substring_index(text, ">", -1).contains("<")
        anchored_result = regexp_replace(text, anchored_pattern, f"$1{replacement}")
        return when(has_unclosed, anchored_result).otherwise(
            regexp_replace(text, tag_pattern, replacement)
        )

    return get(transform(array(markup), replace), 0)


def _collapse_whitespace(text: Column) -> Column:
    return strip(regexp_replace(text, _COLLAPSIBLE_WHITESPACE, " "))


def _transform_at_depth(
    values: Column, depth: int, func: Callable[[Column], Column]
) -> Column:
    if not depth:
        return func(values)
    return transform(
        values, lambda element: _transform_at_depth(element, depth - 1, func)
    )


def _decode_entities(texts: pa.Array) -> pa.Array:
    return pa.array(_unescape_nested(texts.to_pylist()), texts.type)


def _unescape_nested(value: str | list) -> str | list:
    if isinstance(value, list):
        return [_unescape_nested(element) for element in value]
    return html.unescape(shorten_numeric_entities(value))
