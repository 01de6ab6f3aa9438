"""Synthetic labelled text for training the default models when no labelled corpus is available."""

import re
import string
from collections.abc import Callable, Mapping, Sequence
from random import Random

from wikiloom.llm.tagger import Example

# A template slot: its span label, if any, and a function that generates its value.
Slot = tuple[str | None, Callable[[Random], str]]

_ONSETS = "b c d f g h k l m n p r s t v w z br ch st th sh tr".split()
_VOWELS = "a e i o u a e i o ea ou ie é ü".split()
_CODAS = ["", "", "", *"n r s l t nd ng".split()]
_COMMON_WORDS = """
    the of and to a in is that it for was on with as be by at this are from have not or we you my
    report team build page result group market city school water story change office
    der die und das mit von ist de la le les et en que el los por con
""".split()
_PUNCTUATION = (
    *"........,,,,,,;:!?",
    "!!",
    "...",
    " -",
    " |",
    "###",
    "***",
    "%",
    " &",
    "$$$",
)
_CODE_TEMPLATES = (
    *(
        "X ",
        "X.",
        "X_",
        "_X",
        "__X__",
        ".__X__(",
        "X(",
        "X)\n",
        "X = ",
        "X, ",
        "X:\n",
        "[X]",
        "X/",
    ),
    *(
        "'X' ",
        "`X` ",
        "```X\n",
        "X2 ",
        "X_16k.",
        "\\x2eX",
        "getXValue ",
        "<X>",
        "X\n--------\n",
    ),
    *("|______| X ", "X == 0 ", "(c) 2012-2021 X "),
)

# Programming language keywords, and stems of technical identifiers such as UTF16.
KEYWORDS = "self def return import elif lambda const void nil none null true false"
_IDENTIFIER_STEMS = "utf sha md zip ipv IPv base int float ISO RFC cp x TLSv PKCS Win http SSLv POP".split()
_STATEMENT_TEMPLATES = (
    *("def {n}(self, {c}, {n}={v}):", "class {T}({T}):", "self.{c} = {n}", "{n} = {v}"),
    *(
        "{C} = {v}",
        "{C}_{C} = {f}",
        "return {T}({c}, {v})",
        "if {c} is {k}:",
        "{c} = {k}",
    ),
    *(
        "raise {T}('{n} {c} %r' % {n})",
        "from {n}.{n} import {T}, {T}",
        "{n}.{n}({c}={k}, {n}={v})",
    ),
    *(
        "'{T}': {v},",
        "# {T} {n} {c} {n} {T}, {n} {C}",
        "({f}, {f}, {f}, {f}),",
        "{c}: {T} = {k}",
    ),
    *(
        ">>> {T}('{n}').{c}",
        "{c} = {T}({n})",
        "{c} = self.{n}[{c}]",
        "except ({T}, {T}):",
        "pass",
    ),
    *(
        "{n} = b'\\x{h}\\x{h}\\x{h}\\x{h}'",
        "{n} = {n}(r'[0-9a-zA-Z_]+{n}', '<4s2H3L')",
        "{T}",
    ),
    *(
        "for {c}, {n} in {n}.{n}():",
        '"""{T} the {c} of {n} {T}. {T} {n}."""',
        "{n}[{f}:{f}]",
    ),
    *(
        "{x} = {x} + {x}*{x}",
        "{x}, {x} = {x} // {x}, {x}",
        "{c} = {x}",
        "#!/usr/bin/env {t}",
    ),
    *(
        "{f}:'\\u{h}{h}\\u{h}{h}', {f}:'\\u{h}{h}',",
        "{n} = '{t}_{n}'",
        "'{n}': '{l}.{T}-{f}',",
    ),
)


def characters(
    random: Random, alphabet: str, min_length: int, max_length: int | None = None
) -> str:
    return "".join(
        random.choices(alphabet, k=random.randint(min_length, max_length or min_length))
    )


def generate_from_patterns(random: Random, patterns: Sequence[str]) -> str:
    """Fill a random pattern with a digit for each ``#``, a capital for ``^`` and hex for ``~``."""
    alphabets = {
        "#": string.digits,
        "^": string.ascii_uppercase,
        "~": "0123456789abcdef",
    }
    return "".join(
        random.choice(alphabets.get(char, char)) for char in random.choice(patterns)
    )


def word(random: Random) -> str:
    """Generate a pronounceable pseudo-word to represent an out-of-vocabulary word."""
    parts = (_ONSETS, _VOWELS, _CODAS) * random.choice(
        (1, 1, 1, 2, 2, 2, 2, 3, 3, 4, 6)
    )
    return "".join(map(random.choice, parts))


def generate_prose(random: Random, num_words: int, cues: Sequence[str] = ()) -> str:
    """Generate filler text, occasionally including a word from ``cues`` or using a noisy style."""
    parts, capitalize_next = [], random.random() < 0.5
    for _ in range(num_words):
        draw = random.random()
        vocabulary = cues if draw < 0.04 and cues else _COMMON_WORDS
        part = random.choice(vocabulary) if draw < 0.4 else word(random)
        punctuation = random.choice(_PUNCTUATION) if random.random() < 0.25 else ""
        parts.append(
            (part.capitalize() if capitalize_next or random.random() < 0.05 else part)
            + punctuation
        )
        capitalize_next = punctuation.endswith((".", "!", "?"))
    text = " ".join(parts)
    phrase = " ".join(parts[: random.randint(1, 2)]).title()
    cue = random.choice(cues or _COMMON_WORDS) + random.choice(("", ".", ","))
    repeated_text = random.choice("  \n").join(
        [random.choice((phrase, phrase[:1] + phrase, cue))] * num_words
    )
    separators = [f"{random.choice(_PUNCTUATION[-9:])} "] * 5 + [".\n"]
    noisy_text = "".join(part + random.choice(separators) for part in parts).rstrip()
    styles = (
        text,
        text.upper(),
        text.title(),
        repeated_text,
        noisy_text,
        noisy_text.upper(),
    )
    return random.choices(
        [*styles, _format_as_code(random, parts)], (58, 3, 6, 9, 4, 6, 14)
    )[0]


def _format_as_code(random: Random, parts: list[str]) -> str:
    """Format the words to resemble source code or Markdown."""
    names = (part.strip("".join(_PUNCTUATION)) for part in parts)
    return "".join(
        random.choice(_CODE_TEMPLATES).replace("X", name) for name in names
    ).rstrip()


def generate_source_code(random: Random, cues: Sequence[str]) -> str:
    """Generate source code that uses ``cues`` as identifiers but has no secrets or personal names."""

    def generate_technical_name() -> str:
        return random.choice(_IDENTIFIER_STEMS) + generate_from_patterns(
            random, ("#", "#", "##", "###", "####")
        )

    def generate_type_name() -> str:
        parts = [word(random)[:8].title() for _ in range(random.randint(1, 3))]
        return random.choice(("", "", "", generate_technical_name())) + "".join(parts)

    generators = {
        "n": lambda: random.choice(
            (word(random), word(random)[:5], generate_technical_name().lower())
        ),
        "T": lambda: random.choice(
            (
                generate_type_name,
                generate_type_name,
                generate_type_name,
                generate_technical_name,
            )
        )(),
        "C": lambda: random.choice(
            (word(random), generate_technical_name(), random.choice(cues))
        ).upper(),
        "c": lambda: random.choice(cues),
        "k": lambda: random.choice(("None", "True", "False")),
        "f": lambda: generate_from_patterns(
            random, ("#", "##", "###", "####", "0x~~~~", "0o###", "#.###")
        ),
        "x": lambda: random.choice(string.ascii_lowercase)
        + generate_from_patterns(random, ("", "#", "#")),
        "t": lambda: random.choice(
            (
                generate_technical_name(),
                word(random)[:7] + generate_from_patterns(random, ("#",)),
            )
        ),
        "l": lambda: random.choice(("sk_SK", "en_US", "de_DE", "x86_64")),
        "h": lambda: generate_from_patterns(random, ("~~",)),
        "v": lambda: random.choice(("{}", "{}", "'{}'")).format(
            generators[random.choice("nTCkff")]()
        ),
    }
    template = "\n".join(random.choices(_STATEMENT_TEMPLATES, k=random.randint(2, 7)))
    return re.sub(r"\{(\w)\}", lambda match: generators[match[1]](), template)


def figures(random: Random) -> str:
    """Generate a long list of numbers that are not personal identifiers."""
    pattern, separator = "#" * random.randint(1, 6), random.choice(
        (" ", " ", ", ", "\n", "-")
    )
    return separator.join(
        generate_from_patterns(random, (pattern,))
        for _ in range(random.randint(10, 16))
    )


def fill_template(random: Random, template: str, slots: Mapping[str, Slot]) -> Example:
    """Render a template and return its text and labelled spans.

    ``{slot}`` generates a new value, ``{slot:same}`` repeats the previous one, and ``{slot:upper}``
    repeats it in upper case.
    """
    text, spans, values = "", [], {}
    for literal, name, format_spec, _ in string.Formatter().parse(template):
        text += literal
        if name:
            label, generate_value = slots[name]
            if not format_spec or name not in values:
                values[name] = generate_value(random)
            start = len(text)
            text += values[name].upper() if format_spec == "upper" else values[name]
            # Merge adjacent values with the same label, such as first and last names, into one span.
            if (
                label
                and spans
                and spans[-1][0] == label
                and text[spans[-1][2] : start] == " "
            ):
                start = spans.pop()[1]
            if label:
                spans.append((label, start, len(text)))
    return text, spans


def embed_in_prose(
    random: Random, templates: Sequence[str], cues: Sequence[str]
) -> str:
    """Combine several templates into one, surrounded by filler text and line breaks."""
    parts = [generate_prose(random, random.randint(0, 10), cues)]
    for template in templates:
        parts += [
            template + random.choice(("", "", "", ".", ",")),
            generate_prose(random, random.randint(0, 10), cues),
        ]
    return "".join(part + random.choice("   \n") for part in parts if part).rstrip()
