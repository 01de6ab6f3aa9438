"""Retrieval-augmented answer generation for a table of questions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_join, get

from wikiloom.operators import contexts
from wikiloom.operators.embeddings import embed_questions
from wikiloom.operators.relational import lookup_join
from wikiloom.operators.vector_search import find_nearest
from wikiloom.plans import tables
from wikiloom.plans.answer_cache import with_cached_answer
from wikiloom.plans.embed import open_corpus
from wikiloom.settings import DEFAULT_SETTINGS, Settings
from wikiloom.sources.scratch import stage
from wikiloom.sources.store import Store


def retrieve(
    questions: DataFrame,
    corpus: DataFrame,
    chunks: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build a ``context`` for each embedded question from its nearest chunks in ``corpus``.

    ``chunk_ids`` lists those chunks and ``sources`` their pages, in rank order. ``top_score`` is
    the top hit's cosine similarity. Questions with no hits get empty strings.
    """
    # Stage the hits so their size is known. A small set can then filter the chunk scan directly,
    # which avoids shuffling the text of unmatched chunks.
    hits = stage(
        find_nearest(
            questions, corpus, settings.answering.hits, settings.models.dimension
        )
    )
    matched_chunks = lookup_join(
        chunks, hits.select("chunk_id").distinct(), "chunk_id", "left_semi"
    )
    return with_hits(questions, hits, matched_chunks)


def with_hits(questions: DataFrame, hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Build the same output as ``retrieve`` from precomputed hits."""
    retrieved = contexts.with_context(
        questions.select("question_id", "question"), hits, chunks
    )
    return retrieved.select(
        "question_id",
        "question",
        array_join("hits.chunk_id", ",").alias("chunk_ids"),
        array_join(array_distinct("hits.document_id"), ",").alias("sources"),
        get("hits.score", 0).alias("top_score"),
        "context",
    )


def answer(
    questions: DataFrame,
    corpus: DataFrame,
    chunks: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrieve context and generate an answer for each embedded question."""
    return generate(retrieve(questions, corpus, chunks, settings), settings)


def generate(
    retrieved: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    cache: Store | None = None,
) -> DataFrame:
    """Add ``prompt``, ``truncated`` and ``answer`` columns to each question and its context.

    If a ``cache`` store is given, the model is called only on cache misses.
    """
    models = settings.models
    answering = settings.answering
    build_prompts = (
        contexts.with_fitted_prompt
        if answering.keep_question
        else contexts.with_cut_prompt
    )
    prompts = build_prompts(retrieved, models.tokenizer, answering.max_prompt_tokens)
    if cache is not None:
        return with_cached_answer(cache, prompts, models.generator)
    return contexts.with_answer(prompts, models.generator)


def ask(
    store: Store,
    questions: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    vector_table: str = tables.VECTORS,
    cache: Store | None = None,
) -> DataFrame:
    """Embed the questions and answer them using the store's chunks and vectors.

    Raises ``EncoderMismatchError`` if the configured encoder differs from the one that produced the
    vectors. ``store`` is only read, so this can run concurrently with a load as long as ``cache``
    is a separate store.
    """
    corpus = open_corpus(store, settings.models.signature, vector_table)
    question_texts = questions.select("question_id", "question")
    embedded = stage(embed_questions(question_texts, settings.models.encoder))
    return generate(
        retrieve(embedded, corpus, store.read(tables.CHUNKS), settings), settings, cache
    )
