"""Detect credentials with three regex rules and a linear-chain conditional random field (CRF).

The CRF assigns each token a BIO tag (beginning, inside or outside of a secret) using Viterbi
decoding. Its features are the token shape, context words and file type. It catches what the regex
rules miss: short passwords, bearer and vendor tokens, passwords in URLs and private keys.
"""

from functools import cache

from wikiloom.llm.invented_text import KEYWORDS
from wikiloom.llm.secret_examples import secret_examples
from wikiloom.llm.spans import RegexRule, Scanner
from wikiloom.llm.tagger import Tagger
from wikiloom.llm.tagger_features import TaggingScheme

_SECRET_NAME_PATTERN = "(?i:password|passwd|secret|token|api_?key)"

RULES = (
    RegexRule(
        "assign",
        rf"""({_SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        hint=_SECRET_NAME_PATTERN,
        accepts=lambda match: len(match[2]) >= 12,
    ),
    RegexRule(
        "access",
        "AKIA[A-Z0-9]+",
        hint="AKIA",
        accepts=lambda match: len(match[0]) >= 18,
    ),
    RegexRule("hex", "[0-9a-f]{16,}", hint="[0-9a-f]{16}"),
)

SCHEME = TaggingScheme(
    kinds=("secret",),
    cues={
        "keyword": KEYWORDS,
        "password": "password passwd pwd pass passphrase passwort",
        "secret": "secret token key apikey credential credentials",
        "scheme": "bearer basic",
        "header": "authorization auth",
        "issuer": "ghp gho ghs glpat sk xoxb xoxp hf npm",
        "armor": "begin end rsa openssh",
        "private": "private",
        "identifier": "id uuid commit revision sha sha1 sha256 md5 checksum digest etag hash",
        "unset": "none null true false changeme xxxx todo example redacted",
        "copula": "is was ist est",
    },
    file_features={
        "settings": (0.08, ("shape==", "shape=:")),
        "code": (0.05, ("shape=(", "shape=)", "shape={", "shape=}", "shape=;")),
        "key_file": (0, ("cue=private",)),
        "credentials": (0, ("cue=password", "cue=secret", "cue=header")),
        "checksums": (0.01, ("cue=identifier",)),
    },
    skip_edges=False,
    forms={"secret": r"(?s).{4,}"},
)


@cache
def default_tagger(examples: int = 4500, seed: int = 0) -> Tagger:
    """Train a CRF on ``examples`` synthetic examples. Use ``Tagger.fit`` to train on real data."""
    return Tagger.train(SCHEME, secret_examples(examples, seed))


def secret_scanner(tagger: Tagger | None = None) -> Scanner:
    """Build a scanner that detects and redacts credentials.

    The regex rules produce ``assign``, ``access`` and ``hex`` spans; the CRF produces ``secret``.
    """
    return Scanner(RULES, tagger or default_tagger())
