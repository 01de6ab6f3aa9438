"""Queries that retrieve the top-k chunks for a table of questions, with k from ``settings``."""

from pyspark.sql import DataFrame, SparkSession

from wikiloom.operators import vector_search
from wikiloom.operators.approximate_search import (
    approximate_nearest_neighbors,
    build_knn_graph,
)
from wikiloom.operators.embeddings import compute_document_vectors, with_documents
from wikiloom.operators.keyword_search import bm25_search, fuse_rankings
from wikiloom.operators.product_codes import search_pq_index
from wikiloom.operators.pruned_search import search_with_pruning
from wikiloom.plans import tables
from wikiloom.plans.vector_space import build_pq_index, build_index
from wikiloom.queries.inputs import read_stored_corpus
from wikiloom.settings import DEFAULT_SETTINGS, Settings
from wikiloom.sources.inputs import read_table, read_tables
from wikiloom.sources.scratch import stage
from wikiloom.sources.store import Store


def cosine_scores(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each question's cosine similarity histogram over all chunks, for threshold tuning.

    Returns one row per question and non-empty bin of the range -1 to 1 (binned in tenths), with the
    count, minimum and maximum of the scores.
    """
    questions = read_table(spark, data_dir, "questions")
    corpus = read_stored_corpus(spark, data_dir, settings)
    return vector_search.compute_score_histogram(
        questions, corpus, settings.models.dimension
    )


def top_k_chunks(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the top-k chunks for each question by exact cosine similarity search.

    Ranks start at 1, with ties broken by chunk id. There is no score threshold, so every question
    with a valid vector gets all k hits.
    """
    questions = read_table(spark, data_dir, "questions")
    corpus = read_stored_corpus(spark, data_dir, settings)
    return vector_search.find_nearest(
        questions, corpus, *_get_k_and_dimension(settings)
    )


def pruned_top_k(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the same hits as ``top_k_chunks``, using an index to avoid scoring every pair.

    Chunks are pruned by their angle to their cell's centroid. The ``search_effort`` table records
    the scored and total pair counts for each question.
    """
    k, dimension = _get_k_and_dimension(settings)
    store = Store(spark, output)
    corpus = read_stored_corpus(spark, data_dir, settings)
    index = build_index(
        store, tables.CHUNK_INDEX, corpus, dimension, settings.approximation
    )
    result = search_with_pruning(read_table(spark, data_dir, "questions"), index, k)
    store.replace(tables.SEARCH_EFFORT, result.effort)
    return result.hits


def filtered_search(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each question's top-k chunks among pages that match its space and label filters.

    Filters apply before top-k selection, so a selective filter still returns k hits if enough
    chunks match. A null filter matches everything.
    """
    questions, chunks, pages = read_tables(
        spark, data_dir, "questions", "wiki_chunks", "stored_pages"
    )
    corpus = read_stored_corpus(spark, data_dir, settings)
    return vector_search.find_nearest_in_space_and_label(
        questions, corpus, chunks, pages, *_get_k_and_dimension(settings)
    )


def subtree_search(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each question's top-k chunks within the page subtree that it specifies.

    The subtree is the specified page and its descendants in the hierarchy table. A question that
    specifies no page searches the whole wiki.
    """
    questions, chunks, hierarchy = read_tables(
        spark, data_dir, "questions", "wiki_chunks", "stored_hierarchy"
    )
    corpus = read_stored_corpus(spark, data_dir, settings)
    return vector_search.find_nearest_in_subtree(
        questions, corpus, chunks, hierarchy, *_get_k_and_dimension(settings)
    )


def top_k_documents(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each question's top-k pages by best chunk score, so long pages cannot dominate.

    A page appears at most once per question, with the id, title and score of its best chunk.
    """
    questions, chunks = read_tables(spark, data_dir, "questions", "wiki_chunks")
    corpus = with_documents(
        read_stored_corpus(spark, data_dir, settings), chunks, "title"
    )
    hits = vector_search.find_nearest(
        questions,
        corpus,
        *_get_k_and_dimension(settings),
        carry=["document_id", "title"],
        one_per="document_id",
    )
    return hits.select(
        "question_id", "rank", "document_id", "chunk_id", "title", "score"
    )


def diverse_top_k(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select each question's chunks by maximal marginal relevance to avoid redundant context.

    Chunks are selected greedily from the 20 nearest candidates, and ``rank`` is the selection
    order.
    """
    questions = read_table(spark, data_dir, "questions")
    corpus = read_stored_corpus(spark, data_dir, settings)
    return vector_search.find_nearest_mmr(
        questions, corpus, *_get_k_and_dimension(settings)
    )


def keyword_search(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each question's top-k chunks by BM25, which matches exact names and ticket numbers.

    Matching covers title and text, is case-insensitive and uses no stemming. A chunk must share at
    least one term with the question.
    """
    chunks = read_table(spark, data_dir, "wiki_chunks")
    return bm25_search(
        read_table(spark, data_dir, "questions"), chunks, settings.answering.hits
    )


def hybrid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    depth: int = 50
) -> DataFrame:
    """Combine the top ``depth`` hits of vector and keyword search by reciprocal rank fusion.

    Each hit includes its rank in both lists. A question with results from only one retriever still
    gets hits.
    """
    questions, chunks = read_tables(spark, data_dir, "questions", "wiki_chunks")
    corpus = with_documents(read_stored_corpus(spark, data_dir, settings), chunks)
    rankings = {
        "vector": vector_search.find_nearest(
            questions, corpus, depth, settings.models.dimension
        ),
        "keyword": bm25_search(questions, chunks, depth),
    }
    return fuse_rankings(rankings, settings.answering.hits)


def approx_top_k(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write a reusable ANN index of the chunks and search it for every logged question.

    Scores are exact cosine similarities, but recall is about 97%. Use ``open_index`` to reuse the
    index for later questions.
    """
    k, dimension = _get_k_and_dimension(settings)
    corpus = read_stored_corpus(spark, data_dir, settings)
    store = Store(spark, output)
    ann_settings = settings.approximation
    index = build_index(store, tables.CHUNK_INDEX, corpus, dimension, ann_settings)
    hits = approximate_nearest_neighbors(
        _read_logged_questions(spark, data_dir), index, k, ann_settings
    )
    return hits.withColumnRenamed("question_id", "ask_id")


def compressed_top_k(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Search a product quantization index for every logged question and rescore the shortlist.

    Codes take 17 bytes per chunk. The output has the same columns as ``approx_top_k``, and scores
    are exact cosine similarities. In a large corpus, each question probes enough nearby cells to
    cover about 99% or more of the exact hits. Use ``open_pq_index`` to reuse the saved index.
    """
    k, dimension = _get_k_and_dimension(settings)
    corpus = read_stored_corpus(spark, data_dir, settings)
    pq_settings = settings.compression
    index = build_pq_index(Store(spark, output), corpus, dimension, pq_settings)
    questions = _read_logged_questions(spark, data_dir)
    hits = search_pq_index(
        questions,
        index,
        k,
        pq_settings.shortlist,
        pq_settings.least_scanned,
        pq_settings.recall,
    )
    return hits.withColumnRenamed("question_id", "ask_id")


def approx_related_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the pages most similar to each page, using mean-pooled chunk vectors.

    The search is approximate, as in ``approx_top_k``. Pages without a searchable chunk are
    excluded.
    """
    k, dimension = _get_k_and_dimension(settings)
    chunks = read_table(spark, data_dir, "wiki_chunks")
    corpus = with_documents(read_stored_corpus(spark, data_dir, settings), chunks)
    page_vectors = compute_document_vectors(corpus, dimension).withColumnRenamed(
        "document_id", "chunk_id"
    )
    store = Store(spark, output)
    ann_settings = settings.approximation
    index = build_index(
        store, tables.DOCUMENT_INDEX, page_vectors, dimension, ann_settings
    )
    return build_knn_graph(index, k, ann_settings).toDF(
        "document_id", "rank", "related_id", "score"
    )


def _read_logged_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    asks = read_table(spark, data_dir, "ask_log").selectExpr(
        "ask_id AS question_id", "embedding"
    )
    return asks.dropDuplicates(["question_id"])


def _get_k_and_dimension(settings: Settings) -> tuple[int, int]:
    return settings.answering.hits, settings.models.dimension
