import hashlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_texts,
    clean_text,
    unpack_token_ids,
    reference_token_ids,
    tokenizer,
)
from tests.support import create_df, collect_sorted_tuples
from wikiloom.llm import arrays
from wikiloom.llm.token_files import (
    MAGIC,
    CompressionConfig,
    read_token_files,
    write_token_files,
)
from wikiloom.llm.token_ids import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(clean_text(seed % 150, 1 + seed % 3) for seed in range(600)),
]
DOC_IDS = Random(0).sample(range(-(10**15), 10**15), len(TEXTS))
FRAGMENTS = [*"ab Z  \n\n\t\r.,!'\"<|1éΣ🚧漢\xa0\x85 　\x1ć", "'s", "<|endoftext|>"]


def assert_token_ids_match_reference(tokenizer_file, texts):
    token_ids, offsets = Vocabulary(tokenizer_file, 7).encode(make_texts(texts))
    actual = [tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])]
    assert actual == [reference_token_ids(text, tokenizer_file, 7) for text in texts]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", TOKENIZER_FILE])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, file):
    monkeypatch.setattr(arrays, "MEMO_ENTRIES", 50)
    rng = Random(0)
    assert_token_ids_match_reference(file, EDGE_CASE_TEXTS)
    for _ in range(3):
        assert_token_ids_match_reference(
            file, ["".join(rng.choices(FRAGMENTS, k=n % 30)) for n in range(1500)]
        )


def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported(tmp_path):
    prefix_space_tokenizer = Tokenizer.from_str(tokenizer("byte_bpe_50k.json").to_str())
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    prefix_space_tokenizer.save(str(tmp_path / "prefixing.json"))
    assert_token_ids_match_reference(
        str(tmp_path / "prefixing.json"), [*EDGE_CASE_TEXTS, clean_text(0)]
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token files")
    docs_df = create_df(
        spark, "doc_id long, text string", list(zip(DOC_IDS, TEXTS, strict=True))
    )
    write_token_files(
        docs_df,
        str(output_dir),
        Vocabulary(TOKENIZER_FILE, 2),
        CompressionConfig(shards=5),
    )
    return output_dir


def test_round_trips_all_or_selected_documents(spark, folder):
    encoded_docs = sorted(
        (doc_id, reference_token_ids(text, TOKENIZER_FILE, 2))
        for doc_id, text in zip(DOC_IDS, TEXTS, strict=True)
    )
    starts = accumulate((len(tokens) for _, tokens in encoded_docs), initial=0)
    all_rows = [
        (doc_id, start, tokens) for (doc_id, tokens), start in zip(encoded_docs, starts)
    ]
    for selected_ids, expected in (
        (None, all_rows),
        ([doc_id for doc_id, _ in encoded_docs[::90]], all_rows[::90]),
    ):
        rows = collect_sorted_tuples(read_token_files(spark, str(folder), selected_ids))
        assert [
            (doc_id, start, unpack_token_ids(tokens)) for doc_id, start, tokens in rows
        ] == expected


def test_index_supports_random_access_and_dictionary_improves_compression(folder):
    dictionary = (folder / "dictionary").read_bytes()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    sort_keys = [("file", "ascending"), ("byte_offset", "ascending")]
    index = pq.read_table(folder / "index").sort_by(sort_keys).to_pylist()
    size_without_dictionary = 0
    for entry in index:
        shard = (folder / "shards" / entry["file"]).read_bytes()
        assert shard.startswith(MAGIC + hashlib.sha256(dictionary).digest())
        content = decompressor.decompress(
            shard[entry["byte_offset"] :][: entry["byte_length"]]
        )
        text = TEXTS[DOC_IDS.index(entry["doc_id"])]
        assert np.frombuffer(content, "<u2").tolist() == reference_token_ids(
            text, TOKENIZER_FILE, 2
        )
        size_without_dictionary += len(zstandard.compress(content))
    assert [entry["doc_id"] for entry in index] == sorted(DOC_IDS)
    assert len({entry["file"] for entry in index}) == 5
    assert sum(entry["byte_length"] for entry in index) < 0.8 * size_without_dictionary


def test_preserves_token_ids_above_uint16_and_detects_corruption(spark, tmp_path):
    docs_df = create_df(
        spark, "doc_id long, text string", [(1, "a"), (1, "a"), (None, None)]
    )
    vocabulary = Vocabulary(TOKENIZER_FILE, 70_000)
    write_token_files(docs_df, str(tmp_path), vocabulary, CompressionConfig(shards=1))
    rows = collect_sorted_tuples(read_token_files(spark, str(tmp_path)))
    duplicate_rows = [
        (1, start, reference_token_ids("a", TOKENIZER_FILE, 70_000)) for start in (1, 3)
    ]
    assert [
        (doc_id, start, unpack_token_ids(tokens)) for doc_id, start, tokens in rows
    ] == [(None, 0, [70_000]), *duplicate_rows]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), vocabulary)

    # Deliberately corrupt the shard.
    (shard,) = (tmp_path / "shards").iterdir()
    shard.write_bytes(shard.read_bytes()[:-2] + b"??")
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()
    shard.write_bytes(MAGIC + bytes(64))
    with pytest.raises(Exception, match="not written with this folder's dictionary"):
        read_token_files(spark, str(tmp_path)).collect()


def test_trains_dictionary_when_all_documents_exceed_sample_length(spark, tmp_path):
    rows = [(doc_id, clean_text(doc_id, 120)) for doc_id in range(300)]
    assert min(len(text) for _, text in rows) > CompressionConfig().sample_chars
    docs_df = create_df(spark, "doc_id long, text string", rows)
    write_token_files(docs_df, str(tmp_path), Vocabulary(TOKENIZER_FILE, 2))
    assert zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary").read_bytes()
    ).dict_id()
