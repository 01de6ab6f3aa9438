"""Synthetic PII training data, with similar places, products and numbers as hard negatives."""

from random import Random

from wikiloom.llm.invented_text import (
    Slot,
    embed_in_prose,
    figures,
    fill_template,
    generate_from_patterns,
    generate_source_code,
    word,
)
from wikiloom.llm.tagger import Example

TITLES = "mr mrs ms miss dr prof herr frau madame monsieur señor señora"
STREET_SUFFIXES = "street avenue road lane boulevard drive"
MONTHS = "january february march april may june july august september october november december"

# Words that often precede PII but are far more common in other contexts.
_DISTRACTOR_CUES = "at at at dot name call number account card may road".split()
_CODE_IDENTIFIERS = "name name name call number version account ms value".split()
_INTRODUCTION_TEMPLATES = (
    "{title}. {last:same}",
    "{title} {last:same}",
    "{title}. {first} {last:same}",
    "my name is {first} {last:same}",
    "Name: {first} {last:same}",
    "Dear {last:same},",
    "Dear {first} {last:same},",
    "Regards,\n{first} {last:same}",
    "Sincerely, {first} {last:same}",
    "the patient {first} {last:same}",
    "Customer: {first} {last:same}",
    "Contact {first} {last:same} at {email}",
    "please contact {first} {last:same}",
    "{title}. {last:same}",
)
# Ambiguous mentions: the local context does not reveal the capitalised word's entity type.
_MENTION_TEMPLATES = (
    "{X:same}",
    "{X:same}",
    "with {X:same}",
    "{X:same} said",
    "{X:same}'s",
    "{X:upper}",
)
_PII_TEMPLATES = (
    "{email}",
    "write to {email}",
    "{masked_email}",
    "email: {masked_email}",
    "{phone}",
    "call {local_phone}",
    "call me at {local_phone}",
    "Phone: {local_phone}",
    "Tel. {local_phone}",
    "mobile number is {local_phone}",
    "{card}",
    "card number {card}",
    "{ip}",
    "from IP {ip}",
    "{national_id}",
    "SSN: {national_id}",
    "passport number {account}",
    "account {account}",
    "IBAN {iban}",
    "{address}",
    "lives at {address}",
    "born on {birth_date}",
    "born {birth_date}",
    "date of birth: {birth_date}",
    "DOB {birth_date}",
)
_HARD_NEGATIVE_TEMPLATES = (
    "{date}",
    "published on {date}",
    "{figure}",
    "{figure}",
    "version {figure}",
    "order number {code}",
    "invoice {code}",
    "{code}",
    '{word} = "{digest}"',
    "{word}={digest}",
    "{digest}",
    "the {Word} {Word} {Word}, {Word} {figure}",
    "{capitals} {capitals}-{capitals} {figure}",
    "https://www.{word}.com/{word}",
    "{word}.{word}.org",
    "@{word}",
    "{word}_name = {Word}",
    "{word}(name, {Word})",
    "the name of the {Word} {Word}",
    "contact the {Word} {word}",
    "Contact {word}. {Word} {word}",
    "name. {Word} {word}",
    "{figures}",
    "# {figure}: {capitals}_{capitals} {Word} {Word}, {Word}",
    "{Word}: {Word} {thing:same}",
    "{word}: {thing:same} {word}, {thing:same}",
)


def _random_proper_noun(random: Random) -> str:
    if random.random() < 0.15:
        return word(random)[: random.randint(2, 3)].title()
    return (word(random) + random.choice(("a", "er", "o", "son", "i", "ez"))).title()


def _random_email(random: Random, at: str = "@", dot: str = ".") -> str:
    local_part = word(random) + generate_from_patterns(
        random, ("", "", "##", ".##", f".{word(random)}", f"_{word(random)}")
    )
    domain_labels = [
        word(random) + generate_from_patterns(random, ("", "", "#"))
        for _ in range(random.randint(1, 2))
    ]
    return (
        local_part
        + at
        + dot.join([*domain_labels, random.choice(("com", "org", "net", "edu"))])
    )


def _random_obfuscated_email(random: Random) -> str:
    separator_format = random.choice((" [{}] ", "[{}]", " ({}) ", "({})"))
    return _random_email(
        random,
        separator_format.format("at"),
        random.choice((separator_format.format("dot"), ".")),
    )


def _random_date(random: Random) -> str:
    month = random.choice(MONTHS.split()).title()
    return generate_from_patterns(
        random,
        (
            "19##-0#-1#",
            "1#/0#/19##",
            "2#.0#.19##",
            f"1# {month} 19##",
            f"{month} #, 19##",
        ),
    )


def _random_address(random: Random) -> str:
    street_suffix = random.choice(STREET_SUFFIXES.split()).title()
    return f"{random.randint(1, 10 ** random.randint(1, 4))} {_random_proper_noun(random)} {street_suffix}"


def _pattern_slot(kind: str | None, *patterns: str) -> Slot:
    return kind, lambda random: generate_from_patterns(random, patterns)


_PHONE_PATTERNS = (
    "+# (###) ###-####",
    "+## ## #### ####",
    "+## ### #######",
    "(###) ###-####",
    "###-###-####",
)
_SLOTS: dict[str, Slot] = {
    "first": ("name", _random_proper_noun),
    "last": ("name", _random_proper_noun),
    "email": ("email", _random_email),
    "masked_email": ("email", _random_obfuscated_email),
    "address": ("address", _random_address),
    "birth_date": ("birth_date", _random_date),
    "phone": _pattern_slot("phone", *_PHONE_PATTERNS),
    "local_phone": _pattern_slot(
        "phone",
        *_PHONE_PATTERNS,
        "###-####",
        "0## #### ####",
        "###.###.####",
        "0#########",
    ),
    "card": _pattern_slot(
        "card", "#" * 16, "#" * 16, "#### #### #### ####", "####-####-####-####"
    ),
    "ip": _pattern_slot(
        "ip",
        "1##.##.1##.##",
        "##.1##.##.1##",
        "1##.1##.#.#",
        "2001:db8:~~~~:~~~:~~~~:~~~~:~~:~~~~",
    ),
    "national_id": _pattern_slot("id_number", "###-##-####"),
    "account": _pattern_slot("id_number", "^########", "#########", "^^#######"),
    "iban": _pattern_slot("id_number", "^^## #### #### #### #### ##", "^^" + "#" * 20),
    "title": (None, lambda random: random.choice(TITLES.split()).title()),
    "thing": (None, _random_proper_noun),
    "date": (None, _random_date),
    "figures": (None, figures),
    "figure": _pattern_slot(
        None,
        "#",
        "##",
        "###",
        "20##",
        "#.#",
        "#.##.#",
        "##,###",
        "$###.##",
        "##%",
        "1#:##",
        "19##-20##",
    ),
    "code": _pattern_slot(
        None, "#####", "#######", "^^-####", "^####", "^^^^#^^^##^^^^#^^^#^"
    ),
    "digest": _pattern_slot(None, "~" * 8, "~" * 18, "~" * 40),
    "capitals": _pattern_slot(None, "^^", "^^^"),
    "word": (None, word),
    "Word": (None, lambda random: word(random).title()),
}


def personal_examples(count: int, seed: int) -> list[Example]:
    """Generate synthetic passages with labelled PII spans.

    A person is introduced once, at a random position. Their other mentions use the same templates
    as non-person entities, so only the skip edges between mentions can distinguish the two.
    """
    random = Random(seed)

    def sample_mentions(slot: str, max_mentions: int) -> list[str]:
        return [
            random.choice(_MENTION_TEMPLATES).replace("X", slot)
            for _ in range(random.randint(0, max_mentions))
        ]

    def sample_template() -> str:
        if random.random() < 0.15:
            source_code = generate_source_code(random, _CODE_IDENTIFIERS)
            return (
                f"{source_code}\n# {random.choice(_PII_TEMPLATES)}"
                if random.random() < 0.3
                else source_code
            )
        parts = [random.choice(_PII_TEMPLATES), random.choice(_HARD_NEGATIVE_TEMPLATES)]
        if random.random() < 0.4:
            parts = [
                random.choice(parts),
                random.choice(_INTRODUCTION_TEMPLATES),
                *sample_mentions("last", 3),
            ]
        if random.random() < 0.4:
            parts += sample_mentions("thing", 3)
        random.shuffle(parts)
        return embed_in_prose(random, parts, _DISTRACTOR_CUES)

    return [fill_template(random, sample_template(), _SLOTS) for _ in range(count)]
