from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    clean_text,
    close_pairs,
    documents,
    reference_connected_components,
    reference_simhash,
)
from tests.support import create_df, collect_sorted_tuples
from wikiloom.llm import gray_index
from wikiloom.llm.components import connected_components
from wikiloom.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)


def generate_clustered_fingerprints(count):
    """Generate fingerprints: half by random walks of 1-3 bit flips, half varying in only 12 bits."""
    rng, fingerprints = Random(0), [0, 2**64 - 1]
    while len(set(fingerprints)) < count:
        fingerprint = rng.choice([*fingerprints[-5:], rng.getrandbits(64)])
        for bit in rng.sample(range(64), rng.randint(1, 3)):
            fingerprint ^= 1 << bit
        fingerprints += [
            fingerprint,
            sum(rng.getrandbits(1) << 5 * bit for bit in range(12)),
        ]
    return sorted(np.array(list(set(fingerprints)), np.uint64).view(np.int64).tolist())


def test_gray_rank_inverts_the_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 2**63, 2**64 - 1], np.uint64)
    assert (gray_index.gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize("count", [1, 5, 700])
@pytest.mark.parametrize("distance", [0, 2, 5])
def test_index_finds_each_pair_within_hamming_distance_once(
    monkeypatch, count, distance
):
    monkeypatch.setattr(gray_index, "BRANCHES", 500)
    fingerprints = generate_clustered_fingerprints(count)[:count]
    index = gray_index.GrayIndex(np.array(fingerprints))
    expected = close_pairs(fingerprints, distance)
    batches = index.close_pairs(distance)
    actual = [
        tuple(sorted(pair)) for batch in batches for pair in zip(*batch, strict=True)
    ]
    assert sorted(actual) == expected
    assert index.groups(distance).tolist() == reference_connected_components(
        count, expected
    )


def test_splitting_oversized_shards_preserves_connectivity(spark):
    fingerprints = generate_clustered_fingerprints(600)
    df = create_df(
        spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = collect_sorted_tuples(
        find_spanning_edges(df, len(fingerprints), SimHashConfig(max_shard_size=16))
    )
    index_pairs = [
        (fingerprints.index(high), fingerprints.index(low)) for high, low in edges
    ]
    expected = reference_connected_components(
        len(fingerprints), close_pairs(fingerprints, 2)
    )
    assert reference_connected_components(len(fingerprints), index_pairs) == expected


def test_connected_components_handles_long_chains(spark):
    path = Random(0).sample(range(-20, 20), 40)
    pairs = [*zip(path, path[1:]), (100, 102), (101, 102), (101, 102)]
    edges_df = create_df(
        spark, "high long, low long", [(max(pair), min(pair)) for pair in pairs]
    )
    expected = [*((node, -20) for node in range(-19, 20)), (101, 100), (102, 100)]
    assert collect_sorted_tuples(connected_components(edges_df)) == expected


def test_near_duplicate_groups_match_brute_force(spark):
    long_text = clean_text(0, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        "one two",
        *(f"{long_text} {clean_text(n, n % 4)}" for n in range(24)),
    ]
    texts += [clean_text(n % 20) for n in range(60)]
    fingerprints = [reference_simhash(text) for text in texts]
    components = reference_connected_components(
        len(texts), close_pairs(fingerprints, 2)
    )
    actual = collect_sorted_tuples(
        near_duplicate_groups(documents(spark, texts).repartition(3))
    )
    assert [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ] == list(zip(range(len(texts)), fingerprints, components, strict=True))
    assert len(set(components)) < len(set(fingerprints))


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    first, second, third = map(clean_text, range(3))
    rows = [
        (7, first),
        (7, first),
        (None, first),
        (9, first),
        (7, second),
        (None, third),
    ]
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in rows]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert set(collect_sorted_tuples(deduplicated_df, "doc_id", "text")) == {
        (7, first),
        (7, second),
        (None, third),
    }
    assert deduplicated_df.count() == 3
