"""Evaluate answers, chunk sizes and encoders against the logs and against each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    flatten,
    isnotnull,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    zeroifnull,
)

from wikiloom.functions.text import distinct_terms, normalize_search_text, prepend_title
from wikiloom.functions.vectors import cosine_similarity
from wikiloom.operators.contexts import with_chunks
from wikiloom.operators.relational import lookup_join, with_columns_evaluated_once
from wikiloom.operators.tiles import quantize_score_column


def score_grounding(
    answers: DataFrame, hits: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Score each ``answer`` by the fraction of its distinct terms found in its retrieved chunks.

    The chunk with the most matching terms is cited, with ties broken by rank. Each hit is reduced
    to the terms it shares with the answer before hits are grouped by ``ask_id``.
    """
    answer_terms = with_columns_evaluated_once(
        answers, said=distinct_terms(normalize_search_text(col("answer")))
    ).drop("answer")
    chunk_texts = chunks.select(
        "chunk_id", "document_id", normalize_search_text(prepend_title()).alias("known")
    )
    answer_hits = lookup_join(
        hits.select("ask_id", "hit_rank", "chunk_id"), answer_terms, "ask_id"
    )
    shared_terms = array_intersect("said", split("known", " "))
    citation_key = struct(-size("shared"), "hit_rank", "chunk_id", "document_id")
    term_matches = (
        with_columns_evaluated_once(
            with_chunks(answer_hits, chunk_texts, "document_id", "known"),
            shared=shared_terms,
        )
        .filter(size("shared") > 0)
        .groupBy("ask_id")
        .agg(
            flatten(collect_set("shared")).alias("supported"),
            F.min(citation_key).alias("cited"),
        )
    )
    unsupported_terms = sort_array(array_except("said", coalesce("supported", array())))
    term_count = size("said").cast("long")
    return answer_terms.join(term_matches, "ask_id", "left").select(
        "ask_id",
        term_count.alias("terms"),
        unsupported_terms.alias("unsupported"),
        try_divide(term_count - size(unsupported_terms), term_count).alias("support"),
        col("cited.chunk_id").alias("cited_chunk_id"),
        col("cited.document_id").alias("cited_document_id"),
    )


def get_judged_pages(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return each rated (``ask_id``, ``document_id``) pair, marked ``good`` if any hit was helpful."""
    rated_hits = with_chunks(hits.filter(isnotnull("helpful")), chunks, "document_id")
    return rated_hits.groupBy("ask_id", "document_id").agg(
        bool_or("helpful").alias("good")
    )


def compute_rating_agreement(
    judgments: DataFrame, vectors: DataFrame, variant_column: str
) -> DataFrame:
    """Compute how often a relevant page outscores an irrelevant one, per chunk vector variant.

    ``judgments`` holds each query embedding in ``question``. A page's score is the highest cosine
    similarity of its chunks. Relevant/irrelevant ``pairs`` per ``ask_id`` are counted by rank
    without being materialized. A tie counts as half a win towards ``agreement``.
    """
    score = quantize_score_column(cosine_similarity(col("question"), col("embedding")))
    counts_by_score = (
        lookup_join(judgments, vectors, "document_id")
        .groupBy(variant_column, "ask_id", "document_id", "good")
        .agg(F.max(score).alias("score"))
        .dropna(subset="score")
        .groupBy(variant_column, "ask_id", "score")
        .agg(count_if("good").alias("goods"), count_if(~col("good")).alias("bads"))
    )
    cumulative_negatives = F.sum("bads").over(
        Window.partitionBy(variant_column, "ask_id").orderBy("score")
    )
    return (
        counts_by_score.withColumn(
            "wins", col("goods") * (cumulative_negatives - col("bads") / 2)
        )
        .groupBy(variant_column, "ask_id")
        .agg(
            (F.sum("goods") * F.sum("bads")).alias("pairs"), F.sum("wins").alias("wins")
        )
        .filter(col("pairs") > 0)
        .groupBy(variant_column)
        .agg(
            count("*").alias("asks"),
            F.sum("pairs").alias("pairs"),
            (F.sum("wins") / F.sum("pairs")).alias("agreement"),
        )
    )


def compare_hits(
    questions: DataFrame, old_hits: DataFrame, new_hits: DataFrame
) -> DataFrame:
    """Return each question's old and new chunk ids, with counts of shared chunks and pages."""
    comparison = questions.select("question_id")
    for name, hits in (("old", old_hits), ("new", new_hits)):
        sorted_hits = sort_array(
            collect_list(struct("rank", "chunk_id", "document_id"))
        )
        hits_by_question = hits.groupBy("question_id").agg(sorted_hits.alias(name))
        comparison = comparison.join(hits_by_question, "question_id", "left")

    def count_overlap(field: str):
        intersection = array_intersect(f"old.{field}", f"new.{field}")
        return zeroifnull(array_size(intersection)).cast("long")

    return comparison.select(
        "question_id",
        concat_ws(",", "old.chunk_id").alias("old_chunk_ids"),
        concat_ws(",", "new.chunk_id").alias("new_chunk_ids"),
        count_overlap("chunk_id").alias("shared_chunks"),
        count_overlap("document_id").alias("shared_pages"),
    )
