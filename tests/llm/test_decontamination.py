import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ASCII_LOWERCASE_TABLE,
    clean_text,
    documents,
)
from tests.support import (
    collect_dicts,
    create_df,
    get_physical_plan,
    collect_sorted_tuples,
)
from wikiloom.llm import queries, suffix_array
from wikiloom.llm.decontamination import (
    decontaminate,
    find_contamination,
    summarize_leaked_items,
)
from wikiloom.llm.suffix_array import SuffixArray

ITEMS_SCHEMA = "item_id long, text string"
SHORT_TEXTS = st.lists(st.lists(st.integers(5, 7), max_size=14), min_size=1, max_size=4)


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def reference_matches(words, item_words, min_length):
    """Yield (start, item_start, length) for each maximal match of at least `min_length` words."""
    for start, item_start in np.ndindex(len(words), len(item_words)):
        length = 0
        while start + length < len(words) and item_words[item_start + length :][:1] == [
            words[start + length]
        ]:
            length += 1
        if length >= min_length and not (
            start and item_start and words[start - 1] == item_words[item_start - 1]
        ):
            yield start, item_start, length


@settings(max_examples=300, deadline=None, database=None)
@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(1, 4), st.sampled_from([1, 10**6]))
def test_suffix_array_is_sorted_and_finds_all_maximal_matches(
    texts, items, min_length, batch_size
):
    symbols = [
        symbol for sentinel, text in enumerate(texts) for symbol in (*text, sentinel)
    ]
    query = [symbol for item in items for symbol in (*item, -1)]
    index = SuffixArray(np.array(symbols))
    assert index.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "_OCCURRENCES_AT_ONCE", batch_size)
        batches = list(
            index.longest_matches(np.array(query), np.full(len(query), min_length))
        )
    actual = sorted(match for batch in batches for match in zip(*batch, strict=True))
    assert actual == list(reference_matches(symbols, query, min_length))


@pytest.mark.parametrize("block_bytes", [500, 10**6])
def test_spans_and_longest_matches_equal_brute_force_reference(spark, block_bytes):
    rng = Random(0)

    def generate_text(max_words):
        words = rng.choices(["a", "A", "b", "é", "É", "7"], k=rng.randint(0, max_words))
        return "".join(word + rng.choice([" ", "_", ",\n", "[`"]) for word in words)

    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(40) for _ in range(40)),
        "ends in on",
        "e two",
    ]
    items = [
        *enumerate(generate_text(16) for _ in range(12)),
        (20, "one two"),
        (21, None),
        (22, "?!"),
    ]
    items += [(None, "漢字"), (20, "same line same")]
    benchmark_df = create_df(spark, ITEMS_SCHEMA, items + items[:3])
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, 4, block_bytes
    )
    assert len(collect_dicts(result_df)) == len(
        texts
    ) and "Exchange" not in get_physical_plan(result_df)
    for row in collect_dicts(result_df):
        words, hit_positions, longest_matches = (
            tokenize_words(texts[row["doc_id"]]),
            set(),
            set(),
        )
        for item_id, item_words in (
            (item_id, tokenize_words(text)) for item_id, text in items
        ):
            matches = list(
                reference_matches(words, item_words, min(len(item_words), 4))
            )
            hit_positions.update(
                pos for start, _, n in matches for pos in range(start, start + n)
            )
            if matches:
                start, item_start, length = max(matches, key=lambda match: match[2])
                longest_matches.add(
                    (
                        None if item_id is None else str(item_id),
                        length,
                        start,
                        item_start,
                    )
                )
        assert (row["n_words"], row["n_hit"]) == (len(words), len(hit_positions))
        assert [n for span in row["spans"] for n in range(*span.values())] == sorted(
            hit_positions
        )
        assert Counter(tuple(match.values()) for match in row["matches"]) == Counter(
            longest_matches
        )


def test_drops_contaminated_documents_and_reports_full_length_of_long_or_periodic_matches(
    spark,
):
    long_item = clean_text(1, 30_000)
    item = clean_text(2, 2)
    nine_words, ten_words = (
        "-".join(tokenize_words(item)[3:][:count]).replace("e", "E")
        for count in (9, 10)
    )
    texts = [
        f"Before. {long_item}",
        "la " * 300_000,
        f"x {nine_words} x",
        f"x {ten_words} x",
        item,
        None,
    ]
    docs = documents(spark, texts)
    benchmark_df = create_df(
        spark, ITEMS_SCHEMA, [(1, long_item), (2, "la " * 100_000), (3, item)]
    )
    assert collect_sorted_tuples(
        decontaminate(docs, benchmark_df)
    ) == collect_sorted_tuples(docs.filter("doc_id IN (2, 5)"))
    assert collect_sorted_tuples(
        summarize_leaked_items(find_contamination(docs, benchmark_df))
    ) == [
        ("1", 1, len(tokenize_words(long_item)), 0, 1, 0),
        ("2", 1, 100_000, 1, 0, 0),
        ("3", 2, 20, 4, 0, 0),
    ]
    assert decontaminate(docs, benchmark_df.limit(0)).count() == len(texts)


def test_benchmark_overlap_matches_ngram_lookup_reference(spark, small):
    item_ids_by_ngram, expected = defaultdict(set), []
    for item in collect_dicts(queries.read_corpus(spark, small, "benchmark")):
        words = tokenize_words(item["text"])
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(
                str(item["item_id"])
            )
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc in collect_dicts(queries.read_corpus(spark, small)):
        words, hit_positions, item_ids = tokenize_words(doc["text"]), set(), set()
        for start, end in (
            (n, n + size) for size in ngram_sizes for n in range(len(words) - size + 1)
        ):
            if matched_ids := item_ids_by_ngram.get(tuple(words[start:end])):
                hit_positions.update(range(start, end))
                item_ids |= matched_ids
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert collect_sorted_tuples(
        queries.benchmark_overlap(spark, small).drop("longest_match")
    ) == sorted(expected)
    assert 0 < sum(row[-1] for row in expected) < len(expected) / 4
