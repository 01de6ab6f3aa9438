"""Rerank hits with a logistic regression model trained on helpfulness ratings."""

import math
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    concat,
    contains,
    count,
    count_if,
    desc,
    exp,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wikiloom.functions.text import distinct_terms, normalize_search_text, prepend_title
from wikiloom.functions.vectors import is_usable_vector, l2_norm
from wikiloom.operators.embeddings import get_searchable_vectors
from wikiloom.operators.relational import lookup_join
from wikiloom.session import run_concurrently

FEATURES = (
    "reciprocal_rank",
    "logged_score",
    "has_score",
    "cosine",
    "has_cosine",
    "text_overlap",
    "title_overlap",
)
INTERCEPT = "intercept"
# Logged scores above this magnitude are treated as invalid, like NaN.
_MAX_SCORE = 1e6

# Model coefficients by feature name, plus the intercept.
Weights = dict[str, float]


def build_hit_features(
    hits: DataFrame,
    asks: DataFrame,
    chunks: DataFrame,
    vectors: DataFrame,
    dimension: int,
) -> DataFrame:
    """Compute ``FEATURES`` for each distinct hit, using 0 where inputs are missing or invalid."""
    embedding = col("embedding")
    question_vector = when(is_usable_vector(embedding, dimension), embedding)
    questions = asks.dropDuplicates(["ask_id"]).select(
        "ask_id",
        distinct_terms(normalize_search_text(col("question"))).alias("question_terms"),
        question_vector.alias("question_vector"),
        l2_norm(question_vector).alias("question_norm"),
    )
    chunk_texts = chunks.dropDuplicates(["chunk_id"]).select(
        "chunk_id",
        _pad_with_spaces(normalize_search_text(prepend_title())).alias("text_terms"),
        _pad_with_spaces(normalize_search_text(col("title"))).alias("title_terms"),
    )
    chunk_vectors = get_searchable_vectors(vectors, dimension).withColumn(
        "chunk_norm", l2_norm(embedding)
    )
    enriched_hits = lookup_join(
        hits.dropDuplicates(["ask_id", "hit_rank"]), questions, "ask_id", "left"
    )
    enriched_hits = lookup_join(
        enriched_hits,
        chunk_texts.join(chunk_vectors, "chunk_id", "full"),
        "chunk_id",
        "left",
    )

    products = zip_with("question_vector", embedding, lambda a, b: a.cast("double") * b)
    dot_product = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    norms = col("question_norm") * col("chunk_norm")
    score = when(F.abs("score") <= _MAX_SCORE, col("score"))
    features = {
        "reciprocal_rank": 1 / greatest("hit_rank", lit(1)),
        "logged_score": score,
        "has_score": score.isNotNull(),
        "cosine": dot_product / norms,
        "has_cosine": norms.isNotNull(),
        "text_overlap": _question_term_overlap("text_terms"),
        "title_overlap": _question_term_overlap("title_terms"),
    }
    return enriched_hits.select(
        *("ask_id", "hit_rank", "chunk_id", "helpful"),
        *(zeroifnull(features[name].cast("double")).alias(name) for name in FEATURES),
    )


def fit(features: DataFrame) -> Weights:
    """Fit weights on the rated hits, falling back to the base rate if either class is missing."""
    rated = features.filter(isnotnull("helpful"))
    num_rated, num_helpful = rated.agg(count("*"), count_if("helpful")).first()
    if num_helpful in (0, num_rated):
        base_odds = (num_helpful + 1) / (num_rated - num_helpful + 1)
        return dict.fromkeys(FEATURES, 0.0) | {INTERCEPT: math.log(base_odds)}
    training = rated.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("helpful").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1 / num_rated, tol=1e-3, maxIter=50).fit(
        training
    )
    weights = dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True))
    return weights | {INTERCEPT: model.intercept}


def probability(weights: Weights) -> Column:
    """Predict the probability that a hit from ``build_hit_features`` is helpful."""
    log_odds = sum(
        (col(name) * weights[name] for name in FEATURES), lit(weights[INTERCEPT])
    )
    return 1 / (1 + exp(-log_odds))


def predict_out_of_fold(features: DataFrame, num_folds: int = 3) -> Column:
    """Predict each hit's ``probability`` with a model trained with its ``ask_id`` held out."""
    fold = pmod(xxhash64("ask_id"), lit(num_folds)).cast("int")
    fit_tasks = (
        partial(fit, features.filter(fold != held_out)) for held_out in range(num_folds)
    )
    return get(
        array(*map(probability, run_concurrently(features.sparkSession, *fit_tasks))),
        fold,
    )


def rerank_by_probability(
    features: DataFrame, predicted_probability: Column
) -> DataFrame:
    """Add ``probability`` and rank each ask's hits by it, highest first, as ``new_rank``."""
    rank_window = Window.partitionBy("ask_id").orderBy(desc("probability"), "hit_rank")
    scored = features.withColumn("probability", predicted_probability).drop(*FEATURES)
    return scored.withColumn("new_rank", row_number().over(rank_window).cast("long"))


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))


def _question_term_overlap(terms_column: str) -> Column:
    matched_terms = F.filter(
        "question_terms", lambda term: contains(terms_column, _pad_with_spaces(term))
    )
    return try_divide(array_size(matched_terms), array_size("question_terms"))
