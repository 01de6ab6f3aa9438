"""Build contexts, prompts and answers for new and logged questions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    equal_null,
    size,
    try_divide,
)

from wikiloom.functions.prompts import (
    extract_answer,
    count_answer_markers,
    format_prompt,
)
from wikiloom.functions.text import distinct_terms, normalize_search_text, prepend_title
from wikiloom.functions.vectors import is_usable_vector
from wikiloom.models.tokenizers import SubwordTokenizer
from wikiloom.operators import contexts
from wikiloom.operators.documents import chunk_documents
from wikiloom.operators.embeddings import embed_questions
from wikiloom.operators.relational import with_columns_evaluated_once, exclude_ids
from wikiloom.operators.usage import build_logged_contexts, hit_log_to_results
from wikiloom.operators.vector_search import find_nearest
from wikiloom.plans.answer import answer, ask, generate, with_hits
from wikiloom.plans.answer_cache import with_cached_answer
from wikiloom.plans.curate import build_corpus
from wikiloom.plans.embed import embed_all
from wikiloom.plans.purge import find_deleted_pages
from wikiloom.queries.inputs import build_replay_crawl, read_stored_corpus
from wikiloom.settings import DEFAULT_SETTINGS, ModelConfig, Settings
from wikiloom.sources.inputs import read_table, read_tables
from wikiloom.sources.scratch import stage
from wikiloom.sources.store import Store


def answer_questions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Answer the embedded questions from the stored vectors and chunks.

    Returns one row per question, including those with no hits, with the answer's source chunks
    and whether the prompt was truncated.
    """
    questions, chunks = read_tables(spark, data_dir, "questions", "wiki_chunks")
    answers = answer(
        questions, read_stored_corpus(spark, data_dir, settings), chunks, settings
    )
    return answers.select("question_id", "chunk_ids", "truncated", "answer")


def crawl_to_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full pipeline from scratch: crawl, load, curate, validate, embed and answer.

    Each stage reads only the tables written by the previous stage. Questions are embedded here
    with the same encoder as the chunks.
    """
    store = Store(spark, output)
    build_corpus(
        build_replay_crawl(spark, data_dir, settings),
        store,
        settings,
        drop_existing=True,
    )
    embed_all(store, settings)
    answers = ask(store, read_table(spark, data_dir, "questions"), settings)
    return answers.select("question_id", "chunk_ids", "top_score", "answer")


def search_plain_documents(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Chunk, embed and search plain-text documents to get each benchmark question's context.

    This tests retrieval on non-wiki text. A document's source is used as its title, and no table
    is persisted.
    """
    documents = read_table(spark, data_dir, "documents", spread=True).select(
        col("doc_id").cast("string").alias("document_id"),
        col("source").alias("title"),
        col("text").alias("content"),
    )
    models = settings.models
    embedding = models.encoder.encode(prepend_title())
    embedded_chunks = with_columns_evaluated_once(
        chunk_documents(documents, settings.chunking), embedding=embedding
    )
    corpus = embedded_chunks.filter(
        is_usable_vector(col("embedding"), models.dimension)
    )
    benchmark = read_table(spark, data_dir, "benchmark").toDF("question_id", "question")
    questions = stage(embed_questions(benchmark, models.encoder))
    # Chunks are scored as they are embedded, and only documents with a hit are re-chunked.
    hits = stage(
        find_nearest(
            questions,
            corpus,
            settings.answering.hits,
            models.dimension,
            ["document_id"],
        )
    )
    matched_documents = documents.join(
        hits.select("document_id").distinct(), "document_id", "left_semi"
    )
    results = with_hits(
        questions,
        hits.drop("document_id"),
        chunk_documents(matched_documents, settings.chunking),
    )
    return results.select("question_id", "chunk_ids", "top_score", "context")


def hit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each logged hit with its chunk's title, text, page and space.

    Hits whose chunk no longer exists are dropped; the remaining hits keep their original ranks.
    """
    hits, chunks, pages = read_tables(
        spark, data_dir, "ask_hits", "wiki_chunks", "stored_pages"
    )
    hits_with_document = contexts.with_chunks(
        hit_log_to_results(hits), chunks, "document_id"
    )
    hits_with_space = contexts.with_pages(
        hits_with_document, pages, "space_key", how="left"
    )
    # Join the text last to avoid shuffling a copy of it for every hit.
    return contexts.with_chunks(
        hits_with_space, chunks, "title", "chunk_text"
    ).selectExpr(
        *("question_id AS ask_id", "rank AS hit_rank", "chunk_id"),
        *("document_id", "space_key", "title", "chunk_text"),
    )


def expand_hit_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand logged hits to their neighbouring chunks and merge adjacent ranges into passages.

    Answers often span a chunk boundary. Returns one row per ask and contiguous passage of a page,
    with the passage's hit count and best rank.
    """
    hits, chunks = read_tables(spark, data_dir, "ask_hits", "wiki_chunks")
    passages = contexts.expand_to_passages(hit_log_to_results(hits), chunks)
    return passages.withColumnRenamed("question_id", "ask_id")


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the context and full prompt of each logged question from its hits.

    Returns one row per ask, with an empty context if none of its hits still exist. No truncation
    is applied.
    """
    return _read_logged_contexts(spark, data_dir).select(
        "ask_id",
        size("hits").cast("long").alias("hit_count"),
        "context",
        format_prompt("context", "question").alias("prompt"),
    )


def truncate_prompts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Truncate logged prompts that exceed the model's token limit.

    The question is at the end of the prompt, so ``truncated`` flags the asks whose question was
    cut off. Use ``fit_context_to_budget`` to preserve the question.
    """
    tokenizer = settings.models.tokenizer
    max_tokens = settings.answering.max_prompt_tokens
    prompts = contexts.with_cut_prompt(
        _read_logged_contexts(spark, data_dir), tokenizer, max_tokens
    )
    return prompts.select("ask_id", "prompt", "full_tokens", "kept_tokens", "truncated")


def truncate_prompts_subword(
    spark: SparkSession, data_dir: str, *, vocabulary: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Truncate logged prompts by a model's subword tokens instead of by words.

    ``vocabulary`` is the path to a ``tokenizer.json`` file, absolute or relative to
    ``TOKENIZER_DIR``. The output schema matches ``truncate_prompts``.
    """
    settings = Settings(models=ModelConfig(tokenizer=SubwordTokenizer(vocabulary)))
    return truncate_prompts(spark, data_dir, settings=settings)


def fit_context_to_budget(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit each logged prompt to the token limit by truncating its context, never its question.

    The context is truncated from the end, which holds the lowest-ranked hits. A prompt fails to
    fit only if its question alone is too long.
    """
    tokenizer = settings.models.tokenizer
    max_tokens = settings.answering.max_prompt_tokens
    prompts = contexts.with_fitted_prompt(
        _read_logged_contexts(spark, data_dir), tokenizer, max_tokens
    )
    return prompts.select("ask_id", "prompt", "tokens", "dropped_tokens", "fits")


def extract_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the answer from the raw model output of each logged question.

    The model echoes its prompt, so the answer is the text after the last marker. If there is no
    marker, ``markers`` is 0 and the whole output is used as the answer.
    """
    outputs = (
        read_table(spark, data_dir, "ask_log")
        .select("ask_id", "model_output")
        .distinct()
    )
    output = col("model_output")
    return outputs.select(
        "ask_id",
        count_answer_markers(output).alias("markers"),
        extract_answer(output).alias("answer"),
    )


def regenerate_answers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Regenerate answers from the logged hits to compare a new model with the logged answers.

    Returns one row per ask with both answers. Two models rarely match exactly, so ``overlap``
    gives the Jaccard similarity of the answers' terms, or null if neither has any. Retrieval is
    not rerun, so only the generator and prompt settings are evaluated.
    """
    new_terms, old_terms = (
        distinct_terms(normalize_search_text(col(name)))
        for name in ("answer", "old_answer")
    )
    overlap = try_divide(
        size(array_intersect(new_terms, old_terms)),
        size(array_union(new_terms, old_terms)),
    )
    logged_answers = extract_answers(spark, data_dir).select(
        "ask_id", col("answer").alias("old_answer")
    )
    return (
        generate(_read_logged_contexts(spark, data_dir), settings)
        .select("ask_id", "answer")
        .join(logged_answers, "ask_id")
        .withColumns(
            {"changed": ~equal_null("answer", "old_answer"), "overlap": overlap}
        )
    )


def cache_generated_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Answer the logged questions in three runs that share a cache; report each answer's origin.

    Run 1 uses all chunks. Run 2 excludes chunks of deleted pages, so only prompts that included
    one miss the cache. Run 3 repeats run 2 with the candidate generator, which shares no cache
    entries with the original. ``origin`` is ``generated``, ``shared`` within the run, or ``cached``
    from an earlier run.
    """
    asks, hits, chunks, pages = read_tables(
        spark, data_dir, "ask_log", "ask_hits", "wiki_chunks", "stored_pages"
    )
    deleted_pages = stage(
        find_deleted_pages(
            pages, build_replay_crawl(spark, data_dir, settings), cautious=False
        )
    )
    models = settings.models
    max_tokens = settings.answering.max_prompt_tokens
    prompts_before, prompts_after = (
        contexts.with_cut_prompt(
            build_logged_contexts(asks, hits, run_chunks), models.tokenizer, max_tokens
        )
        for run_chunks in (
            chunks,
            exclude_ids(chunks, deleted_pages.select("id"), "document_id"),
        )
    )
    prompts_before = prompts_before.select("ask_id", "prompt")
    prompts_after = stage(prompts_after.select("ask_id", "prompt"))
    candidate = settings.candidates.models.generator
    runs = (
        (prompts_before, models.generator),
        (prompts_after, models.generator),
        (prompts_after, candidate),
    )
    store_root = str(Store(spark, output).root)
    results = []
    for run, (prompts, generator) in enumerate(runs, 1):
        answers = with_cached_answer(
            Store(spark, store_root), prompts, generator, "ask_id"
        )
        results.append(
            answers.selectExpr(f"{run}L AS run", "ask_id", "answer", "origin")
        )
    return reduce(DataFrame.union, results)


def _read_logged_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_logged_contexts(
        *read_tables(spark, data_dir, "ask_log", "ask_hits", "wiki_chunks")
    )
