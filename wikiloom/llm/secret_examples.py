"""Synthetic training data for secret detection: credentials and hard negatives in context."""

import string
from random import Random

from wikiloom.llm import invented_text
from wikiloom.llm.invented_text import (
    Slot,
    embed_in_prose,
    characters,
    fill_template,
    generate_from_patterns,
    word,
)
from wikiloom.llm.tagger import Example

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX_DIGITS = "0123456789abcdef"

# Vendor-specific API token prefixes.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-####-####-",
    "xoxp-######-",
    "hf_",
    "npm_",
)
_SECRET_NAMES = """
    password passwd pwd pass passphrase secret token api_key apikey apiKey accessToken dbPassword
    client_secret access_key auth_token SECRET_KEY DB_PASSWORD API_TOKEN credentials db.password
""".split()
_NON_SECRET_NAMES = """
    name host user port path region timeout title level mode version userName LOG_LEVEL db.host
    token_count key_length password_policy max_size
""".split()
_ID_NAMES = """
    id uuid request_id traceId commit revision sha256 md5 checksum digest etag hash
""".split()
_CODE_IDENTIFIERS = "key token name id hash end begin auth value data".split()

_ASSIGNMENT_TEMPLATES = (
    "NAME = VALUE",
    "NAME=VALUE",
    "NAME: VALUE",
    'NAME = "VALUE"',
    "NAME='VALUE'",
    '"NAME": "VALUE",',
    "export NAME=VALUE",
    "--NAME VALUE",
    "connect(NAME='VALUE');",
    "https://{word}.example/{word}?NAME=VALUE",
)
_SENTENCE_TEMPLATES = (
    "the {secret_name} is {password}",
    "use the {secret_name} {password} to sign in",
    "your new {secret_name} is {key}",
    "Authorization: Bearer {key}",
    "Authorization: Bearer {web_token}",
    "Authorization: Basic {encoded}",
    "{scheme}://{word}:{password}@{word}.example/{word}",
    "-----BEGIN RSA PRIVATE KEY-----\n{key_line}\n{encoded}\n-----END RSA PRIVATE KEY-----",
    "-----BEGIN PRIVATE KEY-----\n{key_line}\n{key_line}\n{encoded}\n-----END PRIVATE KEY-----",
    "{issued}",
    "{issued}",
    "{web_token}",
    "{random}",
    "the {secret_name} is {word}",
    "the {secret_name} {word} {word}",
    "Reset your {secret_name}. {Word} {word}",
    "a {secret_name} of {number} characters",
    "{id_name} {identifier}",
    "{identifier}",
    "{number}",
    "{scheme}://{word}.example:{number}/{word}/{word}{number}",
    "{word}.{number}@{word}{number}.example.com",
    "{word}{Word}{Word}({word}_{word}, {number});",
    "{secret_name} = get_{word}()",
    "{secret_name} = ${{{word}}}",
    "{secret_name}: <{word}>",
)


def _random_password(random: Random) -> str:
    stem = random.choice(
        (
            word(random),
            word(random).title(),
            word(random).title() + word(random).title(),
        )
    )
    return stem + generate_from_patterns(
        random, ("#", "##", "####", "##!", "_##", "#^^#", "!#^")
    )


def _random_base64(random: Random, length: int) -> str:
    return random.choice(string.ascii_letters) + characters(
        random, _ALPHANUMERIC + "+/", length - 1
    )


def _random_prefixed_token(random: Random) -> str:
    return generate_from_patterns(random, _TOKEN_PREFIXES) + characters(
        random, _ALPHANUMERIC, 20, 48
    )


def _random_key(random: Random) -> str:
    alphabet = random.choice(
        (
            _ALPHANUMERIC,
            _ALPHANUMERIC + "-_",
            _HEX_DIGITS,
            string.ascii_uppercase + string.digits,
        )
    )
    return characters(random, alphabet, 10, 48)


_SLOTS: dict[str, Slot] = {
    "password": ("secret", _random_password),
    "weak_password": (
        "secret",
        lambda random: word(random) + generate_from_patterns(random, ("#", "##")),
    ),
    "key": ("secret", _random_key),
    "issued": ("secret", _random_prefixed_token),
    "random": ("secret", lambda random: characters(random, _ALPHANUMERIC, 32, 48)),
    "encoded": (
        "secret",
        lambda random: _random_base64(random, random.randint(22, 43))
        + "=" * random.randint(0, 2),
    ),
    "key_line": ("secret", lambda random: _random_base64(random, 64)),
    "web_token": (
        "secret",
        lambda random: "eyJ"
        + ".".join(characters(random, _ALPHANUMERIC + "-_", 20, 50) for _ in range(3)),
    ),
    "secret_name": (None, lambda random: random.choice(_SECRET_NAMES)),
    "password_name": (
        None,
        lambda random: random.choice(("password", "passwd", "DB_PASSWORD")),
    ),
    "plain_name": (None, lambda random: random.choice(_NON_SECRET_NAMES)),
    "id_name": (None, lambda random: random.choice(_ID_NAMES)),
    "identifier": (
        None,
        lambda random: generate_from_patterns(
            random,
            (
                "~" * 7,
                "~" * 12,
                "~" * 40,
                "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
                "^^-#####",
                "^#^^##",
            ),
        ),
    ),
    "number": (
        None,
        lambda random: generate_from_patterns(
            random,
            (
                "#",
                "##",
                "####",
                "#.#",
                "#.##.#",
                "###.##.###.##",
                "+# (###) ###-####",
                "#" * 16,
                "20##-0#-1#",
            ),
        ),
    ),
    "unset": (
        None,
        lambda random: random.choice(
            ("None", "null", "true", "false", "changeme", "xxxx", "TODO")
        ),
    ),
    "scheme": (
        None,
        lambda random: random.choice(("https", "postgres", "mysql", "redis", "amqp")),
    ),
    "word": (None, word),
    "Word": (None, lambda random: word(random).title()),
}


def secret_examples(count: int, seed: int) -> list[Example]:
    """Generate short config files, code snippets and prose passages with labelled secret spans."""
    random = Random(seed)

    def sample_assignment() -> str:
        name_template, value_templates = random.choice(
            (
                (
                    "{secret_name}",
                    (
                        "{password}",
                        "{password}",
                        "{key}",
                        "{key}",
                        "{issued}",
                        "{encoded}",
                        "{unset}",
                    ),
                ),
                (
                    "{plain_name}",
                    (
                        "{word}",
                        "{Word}",
                        "{number}",
                        "{word}{number}",
                        "{word}-{word}",
                        "{unset}",
                    ),
                ),
                ("{id_name}", ("{identifier}",)),
                (
                    "{password_name}",
                    ("{password}", "{weak_password}", "{weak_password}"),
                ),
            )
        )
        return (
            random.choice(_ASSIGNMENT_TEMPLATES)
            .replace("NAME", name_template)
            .replace("VALUE", random.choice(value_templates))
        )

    def sample_template() -> str:
        if random.random() < 0.35:
            source_code = invented_text.generate_source_code(random, _CODE_IDENTIFIERS)
            return (
                f"{source_code}\n{sample_assignment()}"
                if random.random() < 0.3
                else source_code
            )
        if random.random() < 0.25:
            return "\n".join(sample_assignment() for _ in range(random.randint(1, 6)))
        parts = [
            (
                sample_assignment()
                if random.random() < 0.3
                else random.choice(_SENTENCE_TEMPLATES)
            )
            for _ in range(random.randint(1, 2))
        ]
        return embed_in_prose(
            random, parts, ("key", "secret", "token", "password", "basic", "private")
        )

    return [fill_template(random, sample_template(), _SLOTS) for _ in range(count)]
