"""Word tokenization and whitespace handling.

Whitespace means Unicode whitespace plus the separators U+001C to U+001F, as in Python's
``str.split``. Spark's built-in ``trim`` and ``\\s`` match only a subset of these characters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    btrim,
    call_function,
    coalesce,
    concat_ws,
    format_string,
    lit,
    lower,
    octet_length,
    regexp_replace,
    size,
    split,
    trim,
    when,
)

_SPACE_CLASS = r"\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\p{Z}"
_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

SPACE = f"[{_SPACE_CLASS}]"
NON_SPACE = f"[^{_SPACE_CLASS}]"
# Whitespace other than the ASCII space. Excluding printable ASCII first keeps the scan cheap.
_NON_STANDARD_SPACE = f"[^ -~](?<={SPACE})"


def words(text: Column) -> Column:
    """Split text on whitespace into an array of words. Null yields an empty array."""
    normalized = regexp_replace(null_to_empty(text), _NON_STANDARD_SPACE, " ")
    return array_remove(split(normalized, " "), "")


def word_count(text: Column) -> Column:
    return size(words(text)).cast("long")


def word_count_sql(column: str) -> str:
    """Return ``word_count`` as a SQL expression string, for use in view definitions."""
    normalized = (
        f"regexp_replace(coalesce({column}, ''), r'{_NON_STANDARD_SPACE}', ' ')"
    )
    return f"bigint(size(array_remove(split({normalized}, ' '), '')))"


def first_words(text: Column, count: Column) -> Column:
    """Truncate ``text`` to its first ``count`` words, preserving whitespace.

    The text must contain at least ``count`` words.
    """
    pattern = format_string(rf"\A(?:{SPACE}*+{NON_SPACE}++){{%d}}+", count)
    return call_function("regexp_extract", text, pattern, lit(0))


def strip(text: Column) -> Column:
    return btrim(text, lit(_SPACE_CHARACTERS))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def normalize_question(question: Column) -> Column:
    """Lowercase a question and collapse its whitespace so that formatting variants compare equal."""
    return array_join(words(lower(question)), " ")


def normalize_search_text(text: Column) -> Column:
    """Extract search terms: lowercased runs of Unicode letters, marks and numbers.

    Terms are joined by single spaces, as a string is far cheaper to store and shuffle than an array.
    """
    return trim(
        regexp_replace(lower(null_to_empty(text)), r"[^\p{L}\p{M}\p{N}]++", " ")
    )


def split_terms(terms: Column | str) -> Column:
    """Split the output of ``normalize_search_text`` into an array of terms."""
    return when(octet_length(terms) > 0, split(terms, " ")).otherwise(array())


def distinct_terms(terms: Column | str) -> Column:
    """Return the distinct terms in the output of ``normalize_search_text``."""
    return array_except(split(terms, " "), array(lit("")))


def prepend_title(
    title: Column | str = "title", text: Column | str = "chunk_text"
) -> Column:
    """Join the page title and chunk text with a newline, as used for embedding and search."""
    return concat_ws("\n", null_to_empty(title), null_to_empty(text))
