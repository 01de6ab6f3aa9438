"""Detect PII with four regex rules and a skip-chain conditional random field (CRF).

In addition to adjacent tokens, the CRF links all mentions of a capitalised word or a number within
a document, ignoring case and accents. Loopy belief propagation then makes their labels consistent:
"Dr. Okafor" in one paragraph tags a bare "OKAFOR" in another. The CRF also detects names,
addresses, birth dates, ID numbers, and contact details in formats that the regex rules miss.
"""

import re
from functools import cache

from wikiloom.llm.invented_text import KEYWORDS
from wikiloom.llm.personal_examples import (
    MONTHS,
    STREET_SUFFIXES,
    TITLES,
    personal_examples,
)
from wikiloom.llm.spans import RegexRule, Scanner
from wikiloom.llm.stop_words import STOP_WORDS
from wikiloom.llm.tagger import Tagger
from wikiloom.llm.tagger_features import TaggingScheme


def _extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_valid_ipv4(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


RULES = (
    RegexRule(
        "email",
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)++",
        hint="@",
        guard="(?<![A-Za-z0-9._%+-])",
    ),
    RegexRule(
        "ip",
        r"[0-9]++(\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]",
        accepts=_is_valid_ipv4,
        guard="(?<![0-9])",
    ),
    RegexRule(
        "card",
        r"[0-9]([\x20-]?[0-9])++",
        hint=r"([0-9][\x20-]?){14}",
        accepts=_is_valid_card_number,
    ),
    RegexRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        accepts=lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
)

SCHEME = TaggingScheme(
    kinds=(
        "email",
        "ip",
        "card",
        "phone",
        "name",
        "address",
        "birth_date",
        "id_number",
    ),
    cues={
        "function": " ".join(STOP_WORDS),
        "title": TITLES,
        "street": STREET_SUFFIXES,
        "month": MONTHS,
        "person": "name patient customer",
        "contact": "contact",
        "keyword": KEYWORDS,
        "greeting": "dear regards sincerely",
        "phone": "phone tel telephone mobile fax call",
        "account": "ssn passport account iban",
        "birth": "born birth dob birthday",
        "article": "version order invoice published",
        "domain": "com org net edu",
        "number": "number",
        "card": "card",
        "at": "at",
        "dot": "dot",
        "is": "is",
    },
    file_features={
        "people": (0, ("cue=title", "cue=person", "cue=greeting")),
        "code": (0.08, ("cue=keyword", "shape=(", "shape=)", "shape==", "shape=_")),
    },
    skip_edges=True,
    forms={
        "email": r"\w(?=.*(?:@|\bat\b)).*",
        "ip": r"\d{1,3}(?:\.\d{1,3}){3}|(?=.*(?:::|(?::\w+){7}))[0-9A-Fa-f:]{3,39}",
        "card": r"\d(?:[ -]?\d){12,18}",
        "phone": r"\+?(?:[ ().-]{0,2}\d){7,15}",
        "name": r"[^\W\d_]++(?:[ .'’-]{1,2}[^\W\d_]++)*+",
        "address": r"\d+ .+",
        "id_number": r"[A-Z\d](?:[ -]?[A-Z\d]){5,33}",
    },
)


@cache
def default_tagger(examples: int = 3500, seed: int = 0) -> Tagger:
    """Train a CRF on ``examples`` synthetic examples. Use ``Tagger.fit`` to train on real data."""
    return Tagger.train(SCHEME, personal_examples(examples, seed), epochs=3)


def personal_data_scanner(tagger: Tagger | None = None) -> Scanner:
    """Build a scanner that detects and redacts the PII types in ``RULES`` and ``SCHEME``."""
    return Scanner(RULES, tagger or default_tagger())
