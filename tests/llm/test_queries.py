"""Compare query results on a directory of Parquet tables with Python reference implementations."""

import html
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    close_pairs,
    reference_connected_components,
    reference_simhash,
    reference_token_ids,
)
from tests.support import collect_dicts, collect_sorted_tuples
from wikiloom.llm import queries


def column(data_dir, table_name, column_name):
    """Return a column's values sorted by the table's zero-based ID, with nulls as empty strings."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return [
        value or ""
        for value in table.sort_by(table.column_names[0])[column_name].to_pylist()
    ]


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.fixture(scope="module")
def texts(small):
    return column(small, "documents", "text")


def test_simhash_groups(spark, small, texts):
    fingerprints = [reference_simhash(text) for text in texts]
    groups = reference_connected_components(len(texts), close_pairs(fingerprints, 2))
    expected = [(n, f"{fingerprints[n]:016x}", group) for n, group in enumerate(groups)]
    assert collect_sorted_tuples(queries.simhash_groups(spark, small)) == expected


def test_license_scan(spark, small, texts):
    phrases = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU General Public",
        "mit": "MIT License",
        "proprietary": "rights reserved",
    }
    expected = [
        ",".join(family for family, phrase in phrases.items() if phrase in text)
        for text in texts
    ]
    actual = collect_sorted_tuples(
        queries.license_scan(spark, small), "doc_id", "families"
    )
    assert actual == list(enumerate(expected))


@pytest.mark.parametrize(
    ("query", "planted"),
    [
        (queries.secret_scan, r'(?i)token = "|[0-9]{16}'),
        (queries.personal_data_scan, r"@|\) 555-|\b[0-9]{16}\b|([0-9]+\.){3}[0-9]"),
    ],
)
def test_scans_flag_only_documents_with_sensitive_data(
    spark, small, texts, query, planted
):
    flagged_ids = collect_sorted_tuples(
        query(spark, small).filter("spans != ''"), "doc_id"
    )
    assert flagged_ids == [
        (n,) for n, text in enumerate(texts) if re.search(planted, text)
    ]


def test_page_main_text(spark, small):
    def extract_article_text(page):
        parts = re.split(
            "<[^>]+>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    expected = list(
        enumerate(map(extract_article_text, column(small, "pages", "html")))
    )
    assert (
        collect_sorted_tuples(queries.page_main_text(spark, small), "page_id", "text")
        == expected
    )


def test_packed_sequences(spark, small, texts):
    token_ids = [reference_token_ids(text, "byte_bpe_50k.json", 0) for text in texts]
    sequence_lengths = Counter()
    for row in sorted(
        collect_dicts(queries.packed_sequences(spark, small)),
        key=lambda row: row["offset"],
    ):
        piece = token_ids[row["doc_id"]][row["start"] :][: row["length"]]
        assert (row["ids_crc32"], row["offset"]) == (
            checksum(piece),
            sequence_lengths[row["sequence_id"]],
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert (
        sequence_lengths.total() == sum(map(len, token_ids))
        and max(sequence_lengths.values()) == 2048
    )
    assert len(sequence_lengths) <= 1.005 * sequence_lengths.total() / 2048


def test_token_file_contents(spark, small, texts):
    token_ids = [reference_token_ids(text, "word_bpe_49k.json", 2) for text in texts]
    offsets = list(accumulate(map(len, token_ids), initial=0))
    expected = [
        (n, offsets[n], len(doc_tokens), checksum(doc_tokens))
        for n, doc_tokens in enumerate(token_ids)
    ]
    assert collect_sorted_tuples(queries.token_file_contents(spark, small)) == expected
