import hashlib
import os
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, make_texts, clean_text, documents
from tests.support import collect_dicts, collect_sorted_tuples
from wikiloom.llm import alignment, arrays, queries
from wikiloom.llm.alignment import align_tokens
from wikiloom.llm.bitmaps import BLOCK_DOCUMENTS, Planes, union_bitmaps
from wikiloom.llm.tokenizer_pair import TokenizerPair

TOKENIZER_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        " ",
        "  lead and trail  ",
        "a;\r\nb   c\n\n  d...)",
        "<|endoftext|> <s></s> <unk> <0x41>",
    ),
    "a block \N{LOWER ONE EIGHTH BLOCK} that one side reads as a space",
    "the " * 700,
    *(clean_text(seed % 9, 3) for seed in range(40)),
]


@cache
def plain_tokenizers():
    byte_level_path, sp_path = (
        os.path.join(os.environ["TOKENIZER_DIR"], file) for file in TOKENIZER_FILES
    )
    byte_level = Tokenizer.from_file(byte_level_path)
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=sp_path)


def reference_token_groups(text):
    """Return a text's aligned token groups, each with (id, start, end) tuples per tokenizer."""
    byte_level, sp_model = plain_tokenizers()
    encoding = byte_level.encode(f" {text}", add_special_tokens=False)
    sp_ids = sp_model.encode(text or "")
    piece_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(id_)
            else piece.replace("▁", " ").encode()
        )
        for id_, piece in zip(sp_ids, map(sp_model.id_to_piece, sp_ids), strict=True)
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return []
    token_spans = []
    for token_ids, tokens in ((encoding.ids, encoding.tokens), (sp_ids, piece_bytes)):
        ends = list(accumulate(map(len, tokens)))
        token_spans.append(list(zip(token_ids, [0, *ends[:-1]], ends, strict=True)))
    shared_ends = {token[2] for token in token_spans[0]} & {
        token[2] for token in token_spans[1]
    }
    groups = [([], []) for _ in shared_ends]
    for side, tokens in enumerate(token_spans):
        group_index = 0
        for token in tokens:
            groups[group_index][side].append(token)
            group_index += token[2] in shared_ends
    return groups


def reference_alignment(texts):
    groups_by_doc = [reference_token_groups(text) for text in texts]
    pairs_by_doc = [
        [
            (a[0], b[0])
            for xs, ys in groups
            for a in xs
            for b in ys
            if a[1] < b[2] and b[1] < a[2]
        ]
        for groups in groups_by_doc
    ]
    counts = Counter()
    doc_counts = Counter()
    max_counts = Counter()
    for pairs in pairs_by_doc:
        counts.update(pairs)
        doc_counts.update(set(pairs))
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    rows = [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            *(
                len(groups),
                len(pairs),
                sum(counts[pair] == max_counts[pair[1]] for pair in pairs),
            ),
            sum(counts[pair] for pair in pairs),
            ";".join(
                "|".join(",".join(str(t[0]) for t in side) for side in g)
                for g in groups
            ),
        )
        for groups, pairs in zip(groups_by_doc, pairs_by_doc, strict=True)
    ]
    return rows, sorted(
        (*p, doc_counts[p], n, n == max_counts[p[1]]) for p, n in counts.items()
    )


@pytest.mark.parametrize("block_bytes", [2000, 2**24])
def test_documents_and_pairs_match_reference(spark, set_conf, block_bytes):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    docs = documents(spark, TEXTS).coalesce(2)
    aligned = align_tokens(
        docs, TokenizerPair(*TOKENIZER_FILES), block_bytes=block_bytes
    )
    rows, pairs = reference_alignment(TEXTS)
    assert collect_sorted_tuples(aligned.documents) == [
        (doc_id, *row) for doc_id, row in enumerate(rows)
    ]
    assert collect_sorted_tuples(aligned.pairs) == pairs
    assert sum(row == (0, 0, 0, 0, 0, 0, "") for row in rows) == 3


def test_query_matches_reference_on_sample_corpus(spark, tiny):
    docs = sorted(
        collect_dicts(queries.read_corpus(spark, tiny)), key=lambda doc: doc["doc_id"]
    )
    rows, _ = reference_alignment([doc["text"] for doc in docs])
    assert collect_sorted_tuples(queries.tokenizer_alignment(spark, tiny)) == [
        (doc["doc_id"], *counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc, (*counts, groups) in zip(docs, rows, strict=True)
    ]


@pytest.mark.parametrize("ending", ["", " ▁"])
def test_slicing_long_text_does_not_change_alignment(monkeypatch, ending):
    texts = make_texts(
        [f" {clean_text(0, 40)} {'é' * 200}{' '.join(TEXTS[2:13])}{ending}"]
    )
    unsliced = alignment._align_texts(TokenizerPair(*TOKENIZER_FILES), texts)
    monkeypatch.setattr(arrays, "SLICE_BYTES", 51)
    sliced = alignment._align_texts(TokenizerPair(*TOKENIZER_FILES), texts)
    assert [field.tolist() for field in sliced] == [
        field.tolist() for field in unsliced
    ]
    assert unsliced.counts.all() == (not ending)


def test_merged_bit_planes_preserve_counts():
    rng = np.random.default_rng(0)
    counts = rng.choice(
        [0, 1, 2, 3, 2**31 + 5], (4, BLOCK_DOCUMENTS), p=[0.96, *[0.01] * 4]
    )
    keys, slots = np.nonzero(counts)
    masks = (slots % 3 == remainder for remainder in range(3))
    planes = union_bitmaps(
        [Planes.of(keys[m], slots[m], counts[keys, slots][m]) for m in masks]
    )
    assert planes.document_counts().tolist() == (counts > 0).sum(axis=1).tolist()
    assert planes.occurrence_counts().tolist() == counts.sum(axis=1).tolist()
    scores = np.array([[1, 0, 7, 1000]])
    assert (
        Planes.unpack(planes.packed()[1]).sums_by_slot(scores) == scores @ counts
    ).all()
