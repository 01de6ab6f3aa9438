"""Tests for secret and PII scanning. All credentials, people and numbers here are synthetic."""

import hashlib
import re
import sysconfig
import time
from dataclasses import replace
from pathlib import Path
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    clean_text,
    documents,
    find_labeled_spans,
    precision_and_recall,
)
from tests.support import (
    collect_dicts,
    create_df,
    get_physical_plan,
    collect_sorted_tuples,
)
from wikiloom.llm import personal_data, secrets
from wikiloom.llm.personal_data import personal_data_scanner
from wikiloom.llm.personal_examples import personal_examples
from wikiloom.llm.secret_examples import secret_examples
from wikiloom.llm.secrets import secret_scanner
from wikiloom.llm.spans import Scanner, summarize_spans
from wikiloom.llm.tagger import Tagger


def extract_digits(match):
    return re.sub("[^0-9]", "", match[0])


def passes_luhn(number):
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(number)))
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *(
        "Token=",
        "API_key",
        "paſſword=",
        "secret",
        ": ",
        "'",
        "AKIA",
        "ABCDEFG1",
        "deadbeef",
    ),
    *(
        "a@b.c",
        "@",
        ".",
        "_",
        "1.2",
        ".0255",
        ".256",
        "4111 1111-1111 1111",
        "+1 (555) ",
        "0100",
    ),
    *("12345678", "-", " ", " ", "\n", "🚧", "é", "٣"),
]


@pytest.mark.parametrize(
    ("make", "plain"),
    [
        (secret_scanner, REFERENCE_SECRET_RULES),
        (personal_data_scanner, REFERENCE_PII_RULES),
    ],
)
def test_rule_spans_match_reference_regexes_and_are_preserved(spark, make, plain):
    rng, scanner = Random(0), make()
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(800)),
    ]
    summary_df = summarize_spans(scanner.scan(documents(spark, texts)), scanner.rules)
    rows = collect_dicts(summary_df)
    for row in rows:
        reference_matches = [
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(plain.items())
            for match in filter(
                is_valid, re.finditer(pattern, texts[row["doc_id"]] or "")
            )
        ]
        expected_spans = [span for _, _, span in sorted(reference_matches)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in expected_spans
        ] == expected_spans
        assert all(
            row[f"n_{k}"] == sum(span.startswith(k) for span in expected_spans)
            for k in plain
        )
    assert len(rows) == len(texts) and "Exchange" not in get_physical_plan(summary_df)
    assert all(any(row[f"n_{kind}"] for row in rows) for kind in plain)


def test_default_taggers_are_accurate_on_held_out_examples():
    assert (
        min(precision_and_recall(secrets.default_tagger(), secret_examples(500, 1)))
        > 0.93
    )
    tagger = personal_data.default_tagger()
    assert min(precision_and_recall(tagger, personal_examples(500, 1))) > 0.93


@pytest.mark.parametrize(
    ("template", "secret"),
    [
        ("host = db\npassword = {}\nport = 5432", "hunter22"),
        ("Connect to postgres://admin:{}@db.example/main today.", "Sunflower81"),
        ("Authorization: Bearer {}", "Zx81KqpWm3Tn7RvB0cLs"),
        ("He pasted {} into the chat.", "ghp_Qw3Er5Ty7Ui9Op1As2Df4Gh6Jk8Lz0Xc"),
    ],
)
def test_tagger_detects_secrets_missed_by_regex_rules(template, secret):
    assert find_labeled_spans(secret_scanner(), template.format(secret)) == [
        ("secret", secret)
    ]


@pytest.mark.parametrize(
    ("template", "kind", "value"),
    [
        ("Please call {} after lunch.", "phone", "555-010-0199"),
        ("Write to {} for more.", "email", "ada [at] example [dot] org"),
        ("She lives at {} with a cat.", "address", "12 Juniper Street"),
        ("He was born on {} in a barn.", "birth_date", "14 March 1975"),
        ("The form says SSN: {} in red.", "id_number", "000-12-3456"),
    ],
)
def test_tagger_detects_pii_missed_by_regex_rules(template, kind, value):
    assert find_labeled_spans(personal_data_scanner(), template.format(value)) == [
        (kind, value)
    ]


def test_distant_name_mentions_require_a_context_cue_and_skip_edges():
    text_without_cue = f"We ate with Okafor at noon.\n{clean_text(1, 200)}\nThen OKÁFOR said no to Lisbon."
    text_with_cue = f"{text_without_cue} It was Dr. Okafor who paid."
    scanner = personal_data_scanner()
    assert find_labeled_spans(scanner, text_without_cue) == []
    assert find_labeled_spans(scanner, text_with_cue) == [
        ("name", n) for n in ("Okafor", "OKÁFOR", "Okafor")
    ]
    linear_chain_tagger = replace(
        scanner.tagger, scheme=replace(personal_data.SCHEME, skip_edges=False)
    )
    assert find_labeled_spans(
        personal_data_scanner(linear_chain_tagger), text_with_cue
    ) == [("name", "Okafor")]


@pytest.mark.parametrize("make", [secret_scanner, personal_data_scanner])
def test_no_false_positives_on_clean_or_junk_text(make):
    prose = clean_text(3, 400)
    texts = [
        prose,
        prose.upper().replace(" ", "!! "),
        "Buy Now.\n" * 300,
        "Sale " * 300,
    ]
    texts += [
        "The password is wrong. Version 2.0 was published on 3 May 2021 in New York."
    ]
    texts += [
        "at " * 40,
        "at. " * 40,
        "def __init__(self, name):\n    self.__class__.__name__",
    ]
    assert [span for text in texts for span in find_labeled_spans(make(), text)] == []


def test_detects_short_and_contact_names_but_ignores_number_lists():
    scanner = personal_data_scanner()
    assert (
        find_labeled_spans(scanner, "Dr. Wu came. We ate with Wu at noon.")
        == [("name", "Wu")] * 2
    )
    assert find_labeled_spans(scanner, "Contact Sarah Connor at the office.") == [
        ("name", "Sarah Connor")
    ]
    start_time = time.monotonic()
    for count in (40, 200_000):
        assert (
            find_labeled_spans(
                scanner, " ".join(str(1000 + 37 * n % 9000) for n in range(count))
            )
            == []
        )
    assert time.monotonic() - start_time < 15


@pytest.mark.parametrize("make", [secret_scanner, personal_data_scanner])
def test_few_false_positives_on_stdlib_source_code(make):
    stdlib_dir = Path(sysconfig.get_path("stdlib"))
    packages = (
        "asyncio",
        "email",
        "importlib",
        "json",
        "logging",
        "multiprocessing",
        "unittest",
    )
    files = [
        file for package in packages for file in (stdlib_dir / package).glob("*.py")
    ]
    scanner = Scanner([], make().tagger)
    spans = [
        span for file in files for span in find_labeled_spans(scanner, file.read_text())
    ]
    # The email addresses in these files are real, so they are not false positives.
    false_positives = [
        text for _, text in spans if not re.fullmatch(r"[\w.-]+@[\w.-]+", text)
    ]
    assert len(false_positives) < len(files) / 5, false_positives


@pytest.mark.parametrize("make", [secret_scanner, personal_data_scanner])
def test_scans_adversarial_input_in_linear_time(make):
    scanner, start_time = make(), time.monotonic()
    for text in (
        "x" * 300_000 + " @",
        "7" * 300_000 + " 1.2",
        "0" * 6000 + ".1.2.3",
        "+1 " * 9000,
    ):
        find_labeled_spans(scanner, text)
    assert time.monotonic() - start_time < 30


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [None, clean_text(0), f"🚧 token={'ab12' * 6} and AKIA{'Z' * 16}."]
    redacted = collect_sorted_tuples(
        secret_scanner().redact(documents(spark, texts), "#")
    )
    assert redacted == collect_sorted_tuples(
        documents(spark, [*texts[:2], "🚧 # and #."])
    )


def test_tagger_can_be_fitted_on_labeled_rows(spark):
    rows = [
        (f"door {n:04} is pin {n + 7:06} ok", [("secret", 17, 23)]) for n in range(200)
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    tagger = Tagger.fit(
        secrets.SCHEME, create_df(spark, schema, [*rows, (None, None)]), 150
    )
    assert find_labeled_spans(Scanner([], tagger), "gate 9999 is pin 123456 ok") == [
        ("secret", "123456")
    ]
