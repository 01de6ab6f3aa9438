"""Train models on author labels and user ratings."""

from pyspark.sql import DataFrame, SparkSession

from wikiloom.operators.reranking import build_hit_features
from wikiloom.plans.learning import train_labeller, train_reranker
from wikiloom.settings import DEFAULT_SETTINGS, Settings
from wikiloom.sources.inputs import read_table, read_tables
from wikiloom.sources.store import Store


def suggest_page_labels(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train on labelled pages and suggest a label for each page, so label filters cover all pages.

    Suggestions are limited to the 30 most frequent labels. A page's own labels never influence its
    prediction, so labelled rows measure accuracy without leakage. The model is saved for
    ``label_new_pages``.
    """
    pages = read_table(spark, data_dir, "stored_pages", spread=True)
    return train_labeller(Store(spark, output), pages)


def rerank_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on user ratings and rerank each question's hits by descending predicted helpfulness.

    Returns one row per logged hit, scored by a model trained without that ask's ratings. A model
    trained on all ratings is saved for ``rerank_new_hits``.
    """
    inputs = read_tables(
        spark, data_dir, "ask_hits", "ask_log", "wiki_chunks", "chunk_embeddings"
    )
    return train_reranker(
        Store(spark, output), build_hit_features(*inputs, settings.models.dimension)
    )
