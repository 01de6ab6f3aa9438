"""Build contexts, prompts and answers from search hits.

Hits have a ``question_id``, a ``rank`` and a ``chunk_id``, with one row per question and rank.
Hits with no matching chunk are dropped. Hits are heavily skewed towards popular chunks, so chunk
text is joined using ``lookup_join``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    try_add,
    when,
)

from wikiloom.functions.prompts import (
    PASSAGE_SEPARATOR,
    extract_answer,
    format_passage,
    format_prompt,
)
from wikiloom.functions.text import null_to_empty
from wikiloom.models.generators import Generator
from wikiloom.models.tokenizers import Tokenizer
from wikiloom.operators.relational import (
    lookup_join,
    repartition_across_cores,
    with_columns_evaluated_once,
)


def with_chunks(hits: DataFrame, chunks: DataFrame, *columns: str) -> DataFrame:
    """Join the given chunk columns to each hit on ``chunk_id``."""
    return lookup_join(hits, chunks.select("chunk_id", *columns).distinct(), "chunk_id")


def with_pages(
    df: DataFrame, pages: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the given page columns to each row on ``document_id``."""
    page_lookup = pages.select(col("id").alias("document_id"), *columns)
    return lookup_join(df, page_lookup, "document_id", how)


def with_context(questions: DataFrame, hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return each ``question_id`` and ``question`` with its ``context`` and rank-ordered ``hits``.

    Each element of ``hits`` includes the hit's original columns and its ``document_id``.
    """
    hit_columns = [
        column for column in hits.columns if column not in ("question_id", "rank")
    ]
    hit = struct(
        "rank",
        *hit_columns,
        "document_id",
        format_passage("title", "chunk_text").alias("passage"),
    )
    enriched_hits = with_chunks(hits, chunks, "document_id", "title", "chunk_text")
    question_texts = questions.select(
        "question_id", null_to_empty("question").alias("question")
    )
    combined = question_texts.unionByName(
        enriched_hits.select("question_id", hit.alias("hit")), True
    )
    return (
        repartition_across_cores(combined, "question_id")
        .groupBy("question_id")
        .agg(
            F.max("question").alias("question"),
            sort_array(collect_list("hit")).alias("hits"),
        )
        .filter(isnotnull("question"))
        .withColumn("context", array_join("hits.passage", PASSAGE_SEPARATOR))
    )


def with_cut_prompt(contexts: DataFrame, tokenizer: Tokenizer, limit: int) -> DataFrame:
    """Add a ``prompt`` truncated to ``limit`` tokens, even if that removes the question."""
    truncation = tokenizer.cut(col("_whole"), lit(limit).cast("long"))
    full_prompts = contexts.withColumn("_whole", format_prompt("context", "question"))
    return with_columns_evaluated_once(full_prompts, _cut=truncation).select(
        *contexts.columns,
        col("_cut.text").alias("prompt"),
        "_cut.full_tokens",
        "_cut.kept_tokens",
        (col("_cut.full_tokens") > limit).alias("truncated"),
    )


def with_fitted_prompt(
    contexts: DataFrame, tokenizer: Tokenizer, limit: int
) -> DataFrame:
    """Add a ``prompt``, truncating only the context so that the full question is preserved.

    ``fits`` is true unless the prompt exceeds ``limit`` tokens even without any context.
    """
    with_overhead = contexts.withColumn(
        "_frame", tokenizer.count(format_prompt(lit(""), "question"))
    )
    context_budget = greatest(limit - tokenizer.joint_tokens - col("_frame"), lit(0))
    prompt = format_prompt("_cut.text", "question")
    token_count = col("_frame") + col("_cut.kept_tokens")
    if tokenizer.joint_tokens:
        token_count = tokenizer.count(prompt)
    return (
        with_columns_evaluated_once(
            with_overhead, _cut=tokenizer.cut(col("context"), context_budget)
        )
        .select(
            *contexts.columns,
            prompt.alias("prompt"),
            token_count.alias("tokens"),
            (col("_cut.full_tokens") - col("_cut.kept_tokens")).alias("dropped_tokens"),
        )
        .withColumns(
            {"fits": col("tokens") <= limit, "truncated": col("dropped_tokens") > 0}
        )
    )


def with_answer(prompts: DataFrame, generator: Generator) -> DataFrame:
    return prompts.withColumn(
        "answer", extract_answer(generator.generate(col("prompt")))
    )


def expand_to_passages(
    hits: DataFrame, chunks: DataFrame, radius: int = 1
) -> DataFrame:
    """Expand each hit by ``radius`` chunks per side and merge contiguous chunks into passages."""
    position_keys = ["document_id", "chunk_index"]
    hit_rank = when(col("shift") == 0, col("rank"))
    expanded_hits = (
        with_chunks(hits, chunks, *position_keys)
        .withColumn("shift", explode(sequence(lit(-radius), lit(radius))))
        .withColumn("chunk_index", try_add("chunk_index", "shift"))
        .groupBy("question_id", *position_keys)
        .agg(count(hit_rank).alias("hits"), F.min(hit_rank).alias("best_rank"))
    )
    texts = chunks.select(
        *position_keys, "chunk_id", null_to_empty("chunk_text").alias("text")
    ).distinct()
    page_window = Window.partitionBy("question_id", "document_id").orderBy(
        "chunk_index", "chunk_id"
    )
    cumulative_window = page_window.rowsBetween(Window.unboundedPreceding, 0)
    follows_gap = col("chunk_index") > try_add("index_before", lit(1))
    # Multiple chunks can share an index, so count the hits only once per index.
    deduplicated_hits = when(~equal_null("chunk_index", "index_before"), col("hits"))
    sorted_chunks = sort_array(collect_list(struct("chunk_index", "chunk_id", "text")))
    return (
        lookup_join(expanded_hits, texts, position_keys)
        .withColumn("index_before", lag("chunk_index").over(page_window))
        .withColumn("gaps_before", count_if(follows_gap).over(cumulative_window))
        .groupBy("question_id", "document_id", "gaps_before")
        .agg(
            F.min("chunk_index").alias("first_index"),
            F.max("chunk_index").alias("last_index"),
            F.sum(deduplicated_hits).alias("hits"),
            F.min("best_rank").alias("best_rank"),
            array_join(sorted_chunks["text"], "\n").alias("passage"),
        )
        .drop("gaps_before")
    )
