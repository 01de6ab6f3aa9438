"""Prompt formatting and answer extraction from model output."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, regexp_count, substring_index

from wikiloom.functions.text import null_to_empty, strip

# The template for a retrieved passage, the separator between passages, the full prompt template,
# and the marker that precedes the answer in the model's output.
PASSAGE_FORMAT = "Title: %s\nContent: %s"
PASSAGE_SEPARATOR = "\n\n"
PROMPT_FORMAT = "Context:\n%s\n\nQuestion: %s\nAnswer:"
ANSWER_MARKER = "Answer:"


def format_passage(title: Column | str, text: Column | str) -> Column:
    return format_string(PASSAGE_FORMAT, null_to_empty(title), null_to_empty(text))


def format_prompt(context: Column | str, question: Column | str) -> Column:
    return format_string(PROMPT_FORMAT, null_to_empty(context), null_to_empty(question))


def extract_answer(output: Column) -> Column:
    """Return the trimmed text after the last answer marker, or the whole output if it has none."""
    return strip(substring_index(output, ANSWER_MARKER, -1))


def count_answer_markers(output: Column) -> Column:
    return regexp_count(null_to_empty(output), lit(ANSWER_MARKER)).cast("long")
