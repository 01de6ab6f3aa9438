import math
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.support import EDGE_CASE_TEXTS, clean_text, documents
from tests.support import create_df, get_physical_plan, collect_sorted_tuples
from wikiloom.llm.fingerprints import (
    DIGITS_PER_SAMPLE,
    fingerprint_similarity,
    weighted_fingerprints,
)

NUM_SAMPLES = 16


def split_fingerprint(fingerprint):
    return [
        fingerprint[n : n + DIGITS_PER_SAMPLE]
        for n in range(0, len(fingerprint), DIGITS_PER_SAMPLE)
    ]


def reference_sample(text, sample_index):
    """Return the (term, step) selected by the published consistent weighted sampling formulas.

    Uses the same uniform random values as the Spark implementation.
    """

    def draw_uniforms(word, stream):
        term_hash = xxhash.xxh64_intdigest(word.encode(), 42)
        seed = xxhash.xxh64_intdigest(struct.pack("<Q", term_hash), 42)
        bits = xxhash.xxh64_intdigest(struct.pack("<i", stream), seed)
        return [(half + 0.5) / 2**32 for half in divmod(bits, 2**32)]

    candidates = []
    for word, weight in Counter(text.lower().split()).items():
        u, v, x, y = *draw_uniforms(word, 2 * sample_index), *draw_uniforms(
            word, 2 * sample_index + 1
        )
        r, c = -math.log(u * v), -math.log(x * y)
        beta = -math.log(u) / r
        step = math.floor(math.log(weight) / r + beta)
        candidates.append((c / (math.exp(r * (step - beta)) * math.exp(r)), word, step))
    return min(candidates)[1:]


def test_sample_collisions_match_reference(spark):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(f"w{n}" for n in rng.zipf(1.3, 5 * size**2)) for size in range(1, 25)
    ]
    fingerprints_df = weighted_fingerprints(
        documents(spark, texts), samples=NUM_SAMPLES
    )
    pairs = {
        (
            (sample_index, digits),
            (sample_index, reference_sample(texts[doc_id], sample_index)),
        )
        for doc_id, fingerprint in collect_sorted_tuples(fingerprints_df)
        for sample_index, digits in enumerate(split_fingerprint(fingerprint))
    }
    actual, expected = map(set, zip(*pairs, strict=True))
    assert len(actual) == len(expected) == len(pairs) < 0.8 * NUM_SAMPLES * len(texts)
    assert not any(
        node in get_physical_plan(fingerprints_df) for node in ("Python", "Arrow")
    )


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    weights = [((1, 1, 0), (0, 1, 1)), ((9, 1, 0), (1, 9, 0)), ((4, 2, 1), (8, 4, 2))]
    weights += [((30, 3, 1), (27, 3, 2)), ((1, 0, 0), (0, 5, 5))]
    num_trials = 250
    texts = [
        "".join(f"{trial}-{term} " * count for term, count in enumerate(term_counts))
        for pair in weights
        for trial in range(num_trials)
        for term_counts in pair
    ]
    rows = collect_sorted_tuples(
        weighted_fingerprints(documents(spark, texts), samples=NUM_SAMPLES)
    )
    samples = np.array(
        [split_fingerprint(fingerprint) for _, fingerprint in rows]
    ).reshape(-1, num_trials, 2, NUM_SAMPLES)
    collision_rates = (samples[:, :, 0] == samples[:, :, 1]).mean(axis=(1, 2))
    expected = [np.minimum(*pair).sum() / np.maximum(*pair).sum() for pair in weights]
    assert collision_rates == pytest.approx(expected, abs=0.025)


def test_equal_bags_of_words_have_equal_fingerprints(spark):
    prose = clean_text(0)
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, prose, " ".join(prose.upper().split()[::-1])]
    )
    rows = collect_sorted_tuples(
        weighted_fingerprints(docs.union(docs), samples=NUM_SAMPLES)
    )
    assert rows[::2] == rows[1::2]
    null, empty, blank, *others, original, reordered = (
        fingerprint for _, fingerprint in rows[::2]
    )
    assert (
        null == empty == blank
        and original == reordered
        and len(null) == NUM_SAMPLES * DIGITS_PER_SAMPLE
    )
    assert len({null, original, *others}) == len(others) + 2


def test_similarity_is_fraction_of_matching_samples(spark):
    cases = [
        (0, "aaaabbbb", "aaaabbbb"),
        (1, "aaaabbbb", "aaabbbbb"),
        (2, "aaaabbbb", None),
    ]
    pairs_df = create_df(spark, "n long, a string, b string", cases)
    assert collect_sorted_tuples(
        pairs_df.select("n", fingerprint_similarity("a", "b"))
    ) == [(0, 1), (1, 0.5), (2, None)]
