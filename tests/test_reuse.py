"""Tests for avoiding redundant model calls through embedding reuse and answer caching."""

import hashlib
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from tests.support import (
    create_df,
    create_input_df,
    get_physical_plan,
    collect_sorted_tuples,
)
from wikiloom.models.encoders import HashingEncoder
from wikiloom.models.generators import Generator
from wikiloom.operators.documents import chunk_by_content
from wikiloom.plans import answer, tables
from wikiloom.plans.answer_cache import expire_entries, with_cached_answer
from wikiloom.plans.page_index import ChunkingMismatchError
from wikiloom.plans.stable_index import index_loads, read_indexed_chunks
from wikiloom.settings import ContentChunkingConfig, ModelConfig, Settings
from wikiloom.sources.store import Store

WORDS = [f"w{number}" for number in Random(0).choices(range(500), k=3000)]


def reference_chunks(words, config=ContentChunkingConfig()):
    def hash_boundary(end):
        return hashlib.md5(
            " ".join(words[end - config.mark_words : end]).encode()
        ).hexdigest()

    chunks = []
    while words:
        candidate_ends = range(config.shortest, config.longest + 1)
        end = (
            min(candidate_ends, key=hash_boundary)
            if len(words) > config.longest
            else len(words)
        )
        chunks.append(" ".join(words[:end]))
        words = words[end:]
    return chunks


def make_counting_encoder(log_path: Path) -> HashingEncoder:
    class CountingEncoder(HashingEncoder):
        def encode_batch(self, texts):
            with log_path.open("a") as file:
                file.write("." * len(texts))
            return super().encode_batch(texts)

    return CountingEncoder()


def make_counting_generator(log_path: Path, *settings) -> Generator:
    @dataclass(frozen=True)
    class CountingGenerator(Generator):
        ending: str = "!"

        @property
        def name(self):
            return self.ending

        def generate(self, prompt):
            def generate_batch(batch: pa.Array) -> pa.Array:
                with log_path.open("a") as file:
                    file.write("".join(batch.to_pylist()))
                return pa.array(
                    [f"Answer: {text}{self.ending}" for text in batch.to_pylist()]
                )

            return arrow_udf(generate_batch, "string")(prompt)

    return CountingGenerator(*settings)


def make_landed_pages(spark, *page_versions):
    rows = [
        {"record_id": record_id, "load_id": load_id, "id": id_, "title": title}
        | {"body": {"storage": {"value": " ".join(words)}}}
        for record_id, (load_id, id_, title, words) in enumerate(page_versions)
    ]
    return create_input_df(spark, "landed_pages", rows)


def prompts(spark, texts):
    return create_df(spark, "question_id long, prompt string", list(enumerate(texts)))


@pytest.mark.parametrize(
    "rule", [ContentChunkingConfig(), ContentChunkingConfig(1, 3, 1)]
)
def test_chunks_end_at_boundary_with_minimum_hash(spark, rule):
    texts = [
        [],
        ["é🚧"],
        ["same"] * 460,
        *(WORDS[:count] for count in (200, 201, 250, 3000)),
    ]
    rows = [(str(n), None, " \n".join(words) or None) for n, words in enumerate(texts)]
    documents = create_df(
        spark, "document_id string, title string, content string", rows
    )
    chunks = chunk_by_content(documents, rule)
    assert collect_sorted_tuples(
        chunks, "document_id", "chunk_index", "chunk_text"
    ) == [
        (str(document_id), *chunk)
        for document_id, words in enumerate(texts)
        for chunk in enumerate(reference_chunks(words, rule))
    ]
    assert "Exchange" not in get_physical_plan(
        chunks
    ) and "Python" not in get_physical_plan(chunks)


def test_edit_reencodes_only_nearby_chunks(spark, tmp_path):
    log_path = tmp_path / "encoded"
    settings = Settings(models=ModelConfig(make_counting_encoder(log_path)))
    store = Store(spark)
    edited_words = [*WORDS[:30], "inserted", *WORDS[30:1500], *WORDS[1510:]]
    loads = [(1, "a", "T", WORDS), (2, "a", "T", edited_words)]
    index_loads(store, make_landed_pages(spark, loads[0]), settings)
    reopened = Store(spark, store.root)
    index_loads(reopened, make_landed_pages(spark, *loads), settings)

    before = reference_chunks(WORDS)
    after = reference_chunks(edited_words)
    new_chunks = set(after) - set(before)
    assert 2 <= len(new_chunks) <= 5 < len(after) / 4
    assert len(log_path.read_text()) == len(before) + len(new_chunks)
    vectors = HashingEncoder().encode_batch([f"T\n{text}" for text in after]).tolist()
    expected = [
        (n, text, vectors[n], 1 + (text in new_chunks)) for n, text in enumerate(after)
    ]
    assert (
        collect_sorted_tuples(
            read_indexed_chunks(reopened).drop("chunk_id", "document_id")
        )
        == expected
    )
    assert reopened.count(tables.VECTORS) == len(after)

    locations_before = reopened.locations(tables.VECTORS)
    index_loads(
        reopened, make_landed_pages(spark, (3, "a", "T", edited_words)), settings
    )
    assert reopened.locations(tables.VECTORS) == locations_before


def test_vectors_are_reused_only_from_previous_version_and_index_is_queryable(
    spark, tmp_path
):
    x, y, store = ["x"], ["y"], Store(spark)
    history = {
        "blanked": [("T", x), ("T", []), ("T", [])],
        "restored": [("T", x), ("T", []), ("T", x)],
        "reverted": [("T", x), ("T", y), ("T", x)],
        "renamed": [("T", x), ("U", x), ("U", x)],
        "restyled": [(None, y), ("", ["<b>y</b>"]), (None, y)],
    }
    page_versions = [
        (n, id_, *v)
        for id_, versions in history.items()
        for n, v in enumerate(versions, 1)
    ]
    index_loads(store, make_landed_pages(spark, *page_versions))
    embedded_loads = dict(
        collect_sorted_tuples(
            read_indexed_chunks(store), "document_id", "embedded_load"
        )
    )
    assert embedded_loads == {"restored": 3, "reverted": 3, "renamed": 2, "restyled": 1}
    assert store.count(tables.VECTORS) == store.count(tables.CHUNKS) == 4

    question = create_df(spark, "question_id long, question string", [(1, "y")])
    for origin in ("generated", "cached"):
        answers = answer.ask(store, question, cache=Store(spark, tmp_path))
        assert collect_sorted_tuples(answers, "answer", "origin") == [("y", origin)]
    with pytest.raises(ChunkingMismatchError):
        small_chunk_settings = Settings(content_chunking=ContentChunkingConfig(10, 20))
        index_loads(
            store, make_landed_pages(spark, (4, "new", "T", x)), small_chunk_settings
        )


def test_model_is_called_once_per_distinct_prompt_across_runs(spark, tmp_path):
    def run(texts, *generator_args):
        generator = make_counting_generator(tmp_path / "seen", *generator_args)
        prompts_df = prompts(spark, texts)
        cache = Store(spark, tmp_path / "cache")
        answers = with_cached_answer(cache, prompts_df.union(prompts_df), generator)
        return [
            f"{text} {origin}"
            for _, _, text, origin in collect_sorted_tuples(answers)[::2]
        ]

    assert run("abaA") == ["a! generated", "b! generated", "a! shared", "A! generated"]
    assert run("ccb") == ["c! generated", "c! shared", "b! cached"]
    assert run("") == [] and run("a") == ["a! cached"]
    assert sorted((tmp_path / "seen").read_text()) == list("Aabc")
    assert run("a", "?") == ["a? generated"]
    expire_entries(Store(spark, tmp_path / "cache"), datetime.now(UTC))
    assert run("a") == ["a! generated"]


def test_failed_run_keeps_committed_answers(spark, tmp_path, monkeypatch):
    store = Store(spark)
    log_path = tmp_path / "seen"
    prompts_df = prompts(spark, "abcdefghijkl")
    original_update = Store.update

    def fail_on_second_update(self):
        if tables.ANSWER_CACHE in self:
            raise MemoryError("lost the application")
        return original_update(self)

    with monkeypatch.context() as patched, pytest.raises(MemoryError):
        patched.setattr(Store, "update", fail_on_second_update)
        with_cached_answer(
            store, prompts_df, make_counting_generator(log_path), prompts_per_commit=6
        )
    answers = with_cached_answer(
        Store(spark, store.root), prompts_df, make_counting_generator(log_path)
    )
    assert {origin for (origin,) in collect_sorted_tuples(answers, "origin")} == {
        "cached",
        "generated",
    }
    assert sorted(log_path.read_text()) == list("abcdefghijkl")
