"""Tests for the models. Small stub modules replace the ML libraries and their weights."""

import hashlib
import textwrap

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import collect_dicts, create_df, collect_sorted_tuples
from wikiloom.models.encoders import HashingEncoder
from wikiloom.models.tokenizers import SubwordTokenizer
from wikiloom.operators.contexts import with_fitted_prompt
from wikiloom.plans import tables
from wikiloom.plans.answer import ask
from wikiloom.plans.embed import embed_all
from wikiloom.settings import AnswerConfig, ModelConfig, Settings
from wikiloom.sources.store import Store

STUB_MODULES = {
    "sentence_transformers": """
        class SentenceTransformer:
            def __init__(self, letters):
                self.letters = letters

            def encode(self, texts, batch_size, show_progress_bar):
                return [[text.count(letter) for letter in self.letters] for text in texts]
    """,
    "transformers": """
        from types import SimpleNamespace

        def pipeline(task, model, dtype, device_map):
            def generate(prompts, batch_size, max_new_tokens, do_sample):
                assert vars(generate.tokenizer)["pad_token"] == "<end>"
                return [[{"generated_text": f"{p} {model} {max_new_tokens}"}] for p in prompts]

            generate.tokenizer = SimpleNamespace(pad_token=None, eos_token="<end>")
            return generate
    """,
}


@settings(deadline=None, database=None)
@given(
    st.lists(st.text() | st.text("aA \n\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}"), min_size=1)
)
def test_hashing_encoder_adds_one_signed_count_per_word(texts):
    expected = np.zeros((len(texts), 64))
    for row, text in enumerate(texts):
        for word in text.lower().split():
            word_hash = int(hashlib.md5(word.encode()).hexdigest()[:8], 16)
            expected[row, word_hash % 64] += -1 if word_hash // 64 % 2 else 1
    assert np.array_equal(HashingEncoder().encode_batch(texts), expected)


def test_configured_models_embed_and_answer_on_executors(spark, tmp_path):
    for name, code in STUB_MODULES.items():
        (tmp_path / f"{name}.py").write_text(textwrap.dedent(code))
        spark.sparkContext.addPyFile(str(tmp_path / f"{name}.py"))
    models = ModelConfig.named(
        "sentence-transformers:xy",
        2,
        "subword:byte_bpe_50k.json",
        "transformers:echo",
        12,
    )
    config = Settings(models=models, answering=AnswerConfig(hits=1))
    store = Store(spark)
    schema = "chunk_id string, document_id string, title string, chunk_text string"
    chunks = create_df(spark, schema, [("a", "1", "x", "xx"), ("b", "2", "x", "y")])
    store.replace(tables.CHUNKS, chunks)
    vectors = embed_all(store, config)
    assert collect_sorted_tuples(vectors, "chunk_id", "embedding") == [
        ("a", [3, 0]),
        ("b", [1, 1]),
    ]
    questions = create_df(spark, "question_id long, question string", [(1, "why")])
    assert collect_sorted_tuples(
        ask(store, questions, config), "chunk_ids", "answer"
    ) == [("b", "echo 12")]
    with pytest.raises(Exception, match="has dimension 3, not 64"):
        embed_all(
            store, Settings(models=ModelConfig.named("sentence-transformers:xyz"))
        )


@pytest.mark.parametrize("role", ["encoder", "tokenizer", "generator"])
def test_rejects_unknown_models(role):
    with pytest.raises(ValueError, match=f"unknown {role}"):
        ModelConfig.named(**{role: "other:model"})


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_subword_truncation_respects_character_boundaries_and_token_limit(
    spark, vocabulary
):
    text = "unbelievable 🧭🧭\n\n  Жар <|endoftext|>"
    tokenizer = SubwordTokenizer(vocabulary)
    truncated_df = spark.range(0, 30, 1, 1).withColumn(
        "cut", tokenizer.cut(lit(text), col("id"))
    )
    for row in collect_dicts(
        truncated_df.select(
            "id", "cut.*", tokenizer.count(col("cut.text")).alias("count")
        )
    ):
        assert (
            text.startswith(row["text"])
            and row["count"] == row["kept_tokens"] <= row["id"]
        )
        assert (row["text"] == text) == (row["full_tokens"] <= row["id"])


def test_context_is_truncated_to_subword_token_limit(spark):
    rows = [(n, "A tale. " * n + "Unbelievable!\n" * 40, "Why?") for n in range(12)]
    contexts = create_df(
        spark, "n long, context string, question string", rows
    ).coalesce(1)
    for row in collect_dicts(
        with_fitted_prompt(contexts, SubwordTokenizer("byte_bpe_50k.json"), 50)
    ):
        assert (
            row["prompt"].endswith("Question: Why?\nAnswer:")
            and 40 <= row["tokens"] <= 50
        )
