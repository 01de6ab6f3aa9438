from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    clean_text,
    documents,
    unpack_token_ids,
    reference_token_ids,
)
from tests.support import collect_dicts, create_df, collect_sorted_tuples
from wikiloom.llm.packing import (
    PackingConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from wikiloom.llm.packing_plan import best_fit_decreasing, plan_layouts
from wikiloom.llm.token_ids import Vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"


def validate_and_count_sequences(layouts, counts, capacity):
    """Assert that the layouts contain exactly the given pieces and return the sequence count."""
    packed_counts = Counter()
    for layout in layouts:
        assert (
            layout.free == capacity - sum(length * n for length, n in layout.runs) >= 0
        )
        assert layout.runs and layout.sequences > 0
        for length, num_pieces in layout.runs:
            packed_counts[length] += num_pieces * layout.sequences
    assert packed_counts == Counter(counts)
    return sum(layout.sequences for layout in layouts)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 30),
    st.sampled_from([0.05, 0.25, 0.5, 1]),
)
@example({1: 1, 2: 1, 4: 245, 21: 1}, 4, 0.05)
def test_plan_packs_every_piece_exactly_once(counts, num_groups, large_share):
    num_sequences = validate_and_count_sequences(
        plan_layouts(counts, 60, num_groups, large_share), counts, 60
    )
    assert (
        num_sequences
        <= 2 * sum(length * count for length, count in counts.items()) / 60 + 1
    )
    assert num_sequences <= validate_and_count_sequences(
        best_fit_decreasing([], counts, 60), counts, 60
    )


def test_single_long_piece_does_not_waste_capacity_in_its_group():
    counts = {2047: 1, 1024: 1_000_000}
    config = PackingConfig()
    layouts = plan_layouts(counts, 2048, config.groups, config.large_share)
    assert validate_and_count_sequences(layouts, counts, 2048) == 500_001


def test_plan_outperforms_best_fit_decreasing_on_its_worst_case():
    counts = {1040: 600, 544: 600, 528: 600, 480: 1200}
    assert (
        validate_and_count_sequences(
            best_fit_decreasing([], counts, 2048), counts, 2048
        )
        == 1100
    )
    assert (
        validate_and_count_sequences(plan_layouts(counts, 2048, 5, 0.2), counts, 2048)
        == 900
    )


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng, config = Random(0), PackingConfig()
    length_histogram = Counter(
        int(rng.lognormvariate(6.4, 0.9)) % 2048 + 1 for _ in range(100_000)
    )
    counts = {length: count * 100_003 for length, count in length_histogram.items()}
    layouts = plan_layouts(counts, 2048, config.groups, config.large_share)
    total_tokens = sum(length * count for length, count in counts.items())
    assert (
        validate_and_count_sequences(layouts, counts, 2048)
        < 1.005 * total_tokens / 2048
    )
    assert len(layouts) < 4 * 2048


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, *["hot"] * 70]
    texts += [clean_text(seed, seed % 7) for seed in range(40)]
    docs = documents(spark, texts)
    config = PackingConfig(capacity=64, groups=8)
    packed_df = pack_pieces(
        split_into_pieces(docs, Vocabulary(TOKENIZER_FILE, 0), config), config
    )
    sequences = {
        row["sequence_id"]: unpack_token_ids(row["token_ids"])
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    restored = defaultdict(list)
    columns = ("doc_id", "piece", "start", "length", "sequence_id", "offset")
    for doc_id, piece, start, length, sequence_id, offset in collect_sorted_tuples(
        packed_df, *columns
    ):
        assert start == len(restored[doc_id]) and (piece == 0 or length == 64)
        restored[doc_id] += sequences[sequence_id][offset : offset + length]
    assert restored == {
        n: reference_token_ids(text, TOKENIZER_FILE, 0) for n, text in enumerate(texts)
    }
    assert sorted(sequences) == list(range(len(sequences)))
    lengths = [len(ids) for ids in sequences.values()]
    assert max(lengths) == 64 and sum(lengths) == sum(map(len, restored.values()))
    repacked_df = pack_pieces(
        split_into_pieces(docs.repartition(3), Vocabulary(TOKENIZER_FILE, 0), config),
        config,
    )
    assert collect_sorted_tuples(repacked_df, *columns) == collect_sorted_tuples(
        packed_df, *columns
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="length from 1 to 2048"):
        pack_pieces(
            create_df(spark, "doc_id long, piece int, length long", [(1, 0, 2049)])
        )
