import zlib

import numpy as np

import corpus_pipeline
from tests.llm.support import clean_text, documents, reference_token_ids
from tests.support import collect_sorted_tuples


def test_pipeline_filters_deduplicates_redacts_and_packs_documents(spark, tmp_path):
    # The low-quality texts and the credential are synthetic test data.
    clean_texts = [clean_text(seed) for seed in range(12)]
    text_with_secret = f"{clean_text(20)}\nThe password=abcdef123456789 leaked."
    dropped_texts = [
        None,
        "Too short.",
        clean_text(21).replace(" ", " | "),
        clean_texts[3].replace("The", "the"),
    ]
    documents(spark, [*clean_texts, text_with_secret, *dropped_texts]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def build_expected_row(doc_id, text):
        token_ids = reference_token_ids(text, "byte_bpe_50k.json", 0)
        return doc_id, len(token_ids), zlib.crc32(np.array(token_ids, "<u4"))

    expected_texts = [*clean_texts, f"{clean_text(20)}\nThe [REDACTED] leaked."]
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    expected = [
        build_expected_row(doc_id, text) for doc_id, text in enumerate(expected_texts)
    ]
    assert collect_sorted_tuples(packed_df, "doc_id", "length", "ids_crc32") == expected
    assert set(collect_sorted_tuples(packed_df, "sequence_id")) == {(0,), (1,)}
