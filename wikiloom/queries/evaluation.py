"""Evaluate candidate encoders, chunk sizes and answer grounding."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wikiloom.functions.prompts import extract_answer
from wikiloom.functions.text import prepend_title
from wikiloom.models.encoders import EncoderSignature
from wikiloom.operators import evaluation
from wikiloom.operators.documents import pages_to_documents, chunk_documents
from wikiloom.operators.embeddings import embed_questions, with_documents
from wikiloom.operators.relational import lookup_join
from wikiloom.operators.vector_search import find_nearest, compute_chunk_rank
from wikiloom.plans import embed, tables
from wikiloom.queries.inputs import open_seeded_store
from wikiloom.session import run_concurrently
from wikiloom.settings import DEFAULT_SETTINGS, Settings
from wikiloom.sources.inputs import create_local_df, read_table, read_tables
from wikiloom.sources.scratch import stage


def switch_encoder(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the candidate encoder's index alongside the old one and compare hits per question.

    The old index holds the input vectors and is left unchanged. Each index is searched only with
    question vectors from its own encoder. Each row has both hit lists, their overlap, and the rank
    of the old top hit in the full new ranking.
    """
    store = open_seeded_store(spark, data_dir, output, tables.CHUNKS, tables.VECTORS)
    old_signature = EncoderSignature("outside model", settings.models.dimension)
    top_k = settings.answering.hits
    candidate = settings.candidates.models
    new_table = tables.CANDIDATE_VECTORS
    with store.update() as update:
        embed.check_encoder(update, tables.VECTORS, old_signature)
        embed.record_encoder(update, tables.VECTORS, old_signature)
    questions = read_table(spark, data_dir, "questions")
    chunks = store.read(tables.CHUNKS)

    def search_index(
        queries: DataFrame, signature: EncoderSignature, table: str
    ) -> DataFrame:
        corpus = with_documents(embed.open_corpus(store, signature, table), chunks)
        return find_nearest(
            queries, corpus, top_k, signature.dimension, ["document_id"]
        )

    old_hits, embedded_questions, _ = run_concurrently(
        spark,
        lambda: stage(search_index(questions, old_signature, tables.VECTORS)),
        lambda: stage(embed_questions(questions, candidate.encoder)),
        lambda: embed.embed_all(store, replace(settings, models=candidate), new_table),
    )
    new_hits = search_index(embedded_questions, candidate.signature, new_table)
    old_top_hits = old_hits.filter("rank = 1").join(embedded_questions, "question_id")
    new_corpus = embed.open_corpus(store, candidate.signature, new_table)
    return (
        evaluation.compare_hits(questions, old_hits, new_hits)
        .join(
            compute_chunk_rank(old_top_hits, new_corpus, candidate.dimension),
            "question_id",
            "left",
        )
        .withColumnRenamed("rank", "old_best_rank")
    )


def evaluate_chunk_sizes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Chunk and embed the wiki at several chunk sizes and evaluate each against user ratings.

    Returns one row per candidate chunking with its cost in chunks and words, and ``agreement``:
    how often, within an ask, a page rated helpful scores above one rated otherwise.
    """
    asks, hits, chunks = read_tables(
        spark, data_dir, "ask_log", "ask_hits", "wiki_chunks"
    )
    documents = pages_to_documents(
        read_table(spark, data_dir, "stored_pages", spread=True)
    )
    encoder = settings.models.encoder
    candidates = settings.candidates.chunkings

    def chunk_at_each_size(df: DataFrame) -> DataFrame:
        chunk_dfs = (
            chunk_documents(df, c).withColumn("chunk_size", lit(c.size))
            for c in candidates
        )
        return reduce(DataFrame.union, chunk_dfs)

    questions = embed_questions(asks.select("ask_id", "question").distinct(), encoder)
    question_vectors = questions.select("ask_id", col("embedding").alias("question"))
    judgments = stage(
        lookup_join(
            evaluation.get_judged_pages(hits, chunks), question_vectors, "ask_id"
        )
    )
    # Unrated pages cannot affect agreement, so they are counted but not embedded.
    rated_documents = documents.join(
        judgments.select("document_id").distinct(), "document_id", "left_semi"
    )
    embedded_chunks = chunk_at_each_size(rated_documents).withColumn(
        "embedding", encoder.encode(prepend_title())
    )
    by_size = chunk_at_each_size(documents).groupBy("chunk_size")
    costs = by_size.agg(
        count("*").alias("chunks"), F.sum("word_count").alias("chunk_words")
    )
    return (
        create_local_df(
            spark, [{"chunk_size": c.size} for c in candidates], "chunk_size long"
        )
        .join(costs, "chunk_size", "left")
        .join(
            evaluation.compute_rating_agreement(
                judgments, embedded_chunks, "chunk_size"
            ),
            "chunk_size",
            "left",
        )
        .fillna(0, ["chunks", "chunk_words", "asks", "pairs"])
    )


def answer_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each logged answer is grounded in its chunks and select a chunk to cite.

    Returns one row per ask. ``support`` is the fraction of the answer's distinct terms found in any
    of its retrieved chunks, so a low value suggests a hallucination. Unsupported terms are listed.
    """
    asks, hits, chunks = read_tables(
        spark, data_dir, "ask_log", "ask_hits", "wiki_chunks"
    )
    answers = asks.select("ask_id", extract_answer(col("model_output")).alias("answer"))
    return evaluation.score_grounding(answers.distinct(), hits, chunks)
