"""Small synthetic corpora and reference implementations of the operators."""

import os
import re
import string
from functools import cache
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer

from tests.support import create_df
from wikiloom.llm.arrays import Texts
from wikiloom.llm.invented_text import word
from wikiloom.llm.tagger import Decoder

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One TWO",
    "a b a b a b a b",
    "same line\nsame line\n\nsame line\r\n \n \n",
    "ÉCOLE école İstanbul ΟΔΟΣ 🚧 漢字 no\xa0break em space sep\x1carator",
    "  #1 *50%* <a|b> & $2!  it's   spaced\x00out \n",
]


def documents(spark, texts, sources=("web",)):
    """Create a documents DataFrame with ids starting at 0 and sources assigned round-robin."""
    rows = [
        (
            doc_id,
            text,
            "en",
            sources[doc_id % len(sources)],
            None if text is None else len(text),
        )
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def clean_text(seed: int, sentences: int = 8) -> str:
    """Generate text that passes every quality rule, with ten words per sentence."""
    rng = Random(seed)

    def make_sentence() -> str:
        return "The {} {} of {} {} and {} {} {}.".format(
            *(word(rng)[:7] for _ in range(7))
        )

    return "\n".join(make_sentence() for _ in range(sentences))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_simhash(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def close_pairs(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def make_texts(strings) -> Texts:
    return Texts.of(pa.array(strings, pa.string()))


@cache
def tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def reference_token_ids(text: str | None, file: str, eos_id: int) -> list[int]:
    return [*tokenizer(file).encode(text or "", add_special_tokens=False).ids, eos_id]


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def find_labeled_spans(scanner, text: str) -> list[tuple[str, str]]:
    """Return the label and matched text of every span the scanner detects."""
    (spans,) = scanner.find(make_texts([text]), Decoder(scanner.tagger))
    return [(label, text[start:end]) for label, start, end, _ in spans]


def precision_and_recall(tagger, examples) -> tuple[float, float]:
    predicted = Decoder(tagger).spans(make_texts([text for text, _ in examples]))
    expected = [spans for _, spans in examples]
    true_positives = sum(
        len(set(pred) & set(gold))
        for pred, gold in zip(predicted, expected, strict=True)
    )
    return true_positives / sum(map(len, predicted)), true_positives / sum(
        map(len, expected)
    )
