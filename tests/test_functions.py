import math
import time
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from tests.support import create_df, collect_sorted_tuples
from wikiloom.functions import instants, json_values, markup, prompts, text, vectors

EM_SPACE = "\N{EM SPACE}"
WHITESPACE_CHARS = [char for char in map(chr, range(0x10000)) if char.isspace()]
NON_WHITESPACE_CHARS = [
    "a",
    "é",
    "🚧",
    "\x00",
    "\N{ZERO WIDTH SPACE}",
    "\N{MONGOLIAN VOWEL SEPARATOR}",
]


def evaluate(spark, function, values, data_type="string"):
    df = create_df(spark, f"n long, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in collect_sorted_tuples(df.select("n", function(col("value"))))
    ]


def assert_cases(spark, function, cases, data_type="string"):
    inputs, expected = zip(*cases, strict=True)
    assert evaluate(spark, function, inputs, data_type) == list(expected)


def test_html_to_text_returns_single_line_of_plain_text(spark):
    # The malformed HTML cases are synthetic.
    cases = [
        (None, ""),
        ("", ""),
        ("<h1>Title</h1><p>One<BR/>two</p>", "Title One two"),
        ('<ul><li>a</li><li class="x">b</li></ul>', "- a - b"),
        ("<table><tr><th>k</th><td>v</td></tr></table>", "k v"),
        ("un<b>believ</b>able", "un believ able"),
        ('<link rel="x">y', "- y"),
        (
            '<style>p{margin:0}</style><script>var t="</p>";</script>',
            'p{margin:0} var t=" ";',
        ),
        ("<ac:plain-text-body><![CDATA[x = 1]]></ac:plain-text-body>", ""),
        ("<![CDATA[a > b]]>", "b]]>"),
        ("&lt;b&gt; &amp;lt;", "<b> &lt;"),
        ("a&nbsp;&nbsp;b &copy &#150; &amp &am", "a b © – & &am"),
        ("1 < 2 and 3 > 2", "1 2"),
        ("a < b<br>c", "a < b c"),
        ("a <> b <i>c", "a <> b c"),
        (f"a{EM_SPACE}b", f"a{EM_SPACE}b"),
        (f"a{EM_SPACE}{EM_SPACE}b\r\nc", "a b c"),
        (f"{EM_SPACE}a\x1f", "a"),
    ]
    assert_cases(spark, markup.html_to_text, cases)


@pytest.mark.parametrize("opening", ["x<", "<li x"])
def test_html_to_text_preserves_unclosed_tags_in_linear_time(spark, opening):
    unclosed_tags = opening * 500_000
    start_time = time.monotonic()
    assert evaluate(spark, markup.html_to_text, [f"<b><li>{unclosed_tags}"]) == [
        f"- {unclosed_tags}"
    ]
    assert time.monotonic() - start_time < 30


def test_html_to_text_decodes_numeric_entities_of_any_length(spark):
    cases = [
        (f"a&#{'7' * 5000};b", "a\N{REPLACEMENT CHARACTER}b"),
        (f"&#{'0' * 5000}65;", "A"),
        (f"&#{'0' * 5000} &#x{'0' * 5000}41;", "\N{REPLACEMENT CHARACTER} A"),
    ]
    assert_cases(spark, markup.html_to_text, cases)


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from(WHITESPACE_CHARS + NON_WHITESPACE_CHARS * 4), max_size=12
        ),
        min_size=40,
    )
)
def test_whitespace_handling_matches_python(spark, texts):
    texts = [*texts, *(f"{space}a{space}b{space}" for space in WHITESPACE_CHARS)]
    assert evaluate(spark, text.words, texts) == [value.split() for value in texts]
    assert evaluate(spark, text.strip, texts) == [value.strip() for value in texts]


@pytest.mark.parametrize("count", [0, 1, 50_000])
def test_first_words_preserves_whitespace(spark, count):
    truncated = evaluate(
        spark, lambda t: text.first_words(t, lit(count)), ["\n🚧 " * 50_001]
    )
    assert truncated == [("\n🚧 " * count)[:-1]]


def test_split_terms_tokenizes_unicode_letters_marks_and_numbers(spark):
    accent = "\N{COMBINING ACUTE ACCENT}"
    cases = [
        (None, []),
        ("?! 🚧", []),
        (f"(TK-7) CAFE{accent}", ["tk", "7", f"cafe{accent}"]),
    ]
    assert_cases(
        spark, lambda t: text.split_terms(text.normalize_search_text(t)), cases
    )


def test_parse_instant_accepts_iso_8601_and_defaults_to_utc(spark):
    expected = datetime(2024, 3, 1, 8, tzinfo=UTC)
    valid = [
        "2024-03-01T10:00:00.000+02:00",
        "2024-03-01T08:00:00",
        "2024-03-01 08:00Z",
    ]
    valid += [
        "20240301T023000-0530",
        "2024-03-01T09+01",
        "2024-03-01T08:00:00,0000009Z",
    ]
    invalid = [None, "", "now", "2024", "08:00", "2024-02-30", "2024-03-01T08:00:00Z\n"]
    cases = [(value, expected) for value in valid] + [
        (value, None) for value in invalid
    ]
    assert_cases(
        spark,
        instants.parse_instant,
        [*cases, ("2024-03-01", expected.replace(hour=0))],
    )


def test_day_and_week_truncation_uses_utc(spark):
    timestamps = [
        datetime(2024, 6, 9, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    days = evaluate(spark, instants.utc_day, timestamps, "timestamp")
    weeks = evaluate(spark, instants.utc_week, timestamps, "timestamp")
    assert days == [date(2024, 6, 9), date(1969, 12, 31)]
    assert weeks == [date(2024, 6, 3), date(1969, 12, 29)]


def test_json_get_rejects_malformed_json_and_trailing_content(spark):
    valid = ["null", ' {"a": 1}\n', '{"a": 1, "a": 2}', '"]"']
    invalid = [None, "", "{", '{"a": 1} x', '{"a": 1}]', "1, 2", "NaN", "{'a': 1}"]
    invalid += ['{"a": 1},"end of document"']
    cases = [(value, True) for value in valid] + [(value, False) for value in invalid]
    assert_cases(spark, lambda json: json_values.json_get(json).isNotNull(), cases)


def test_is_truthy_and_scalar_text_depend_on_json_type(spark):
    def get_truthiness_and_text(json):
        value = json_values.json_get(json)
        return array(
            json_values.is_truthy(value).cast("string"), json_values.scalar_text(value)
        )

    cases = [(literal, ["false", None]) for literal in ("null", "false", "[]", "{ }")]
    cases += [("0", ["false", "0"]), ("0.00", ["false", "0"]), ('""', ["false", ""])]
    cases += [('"0"', ["true", "0"]), ("2.5", ["true", "2.5"]), ("[0]", ["true", None])]
    assert_cases(spark, get_truthiness_and_text, cases)


def test_vector_status_returns_first_matching_status(spark):
    cases = [(None, "null_vector"), ([], "wrong_length"), ([math.nan], "wrong_length")]
    cases += [
        ([bad_value, 0.0], "bad_value")
        for bad_value in (None, math.nan, math.inf, -math.inf)
    ]
    cases += [([0.0, -0.0], "zero"), ([0.0, -1e-40], "usable")]
    assert_cases(
        spark, lambda vector: vectors.vector_status(vector, 2), cases, "array<float>"
    )


def test_extract_answer_returns_text_after_last_marker(spark):
    cases = [
        ("Answer: one Answer: two\n", "two"),
        ("no marker", "no marker"),
        (None, None),
    ]
    cases += [("Question: q\nAnswer:", ""), ("answer: a\nb", "answer: a\nb")]
    assert_cases(spark, prompts.extract_answer, cases)
