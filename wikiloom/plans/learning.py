"""Training, persistence and inference for the label classifier and the reranker."""

from pyspark.sql import DataFrame

from wikiloom.operators import labelling, reranking
from wikiloom.plans import tables
from wikiloom.session import run_concurrently
from wikiloom.sources.inputs import create_local_df
from wikiloom.sources.scratch import stage
from wikiloom.sources.store import Store


def train_labeller(store: Store, pages: DataFrame, num_classes: int = 30) -> DataFrame:
    """Train and save a classifier for the most common labels.

    Returns a suggestion for each page, predicted with that page's own labels held out.
    """
    labels = labelling.most_common_labels(pages, num_classes)
    examples = stage(labelling.build_examples(pages, list(labels)))
    with store.update() as update:
        terms = update.replace(
            tables.LABEL_TERMS, labelling.count_terms(examples, len(labels))
        )
        update.replace(tables.LABEL_CLASSES, labelling.count_classes(terms, labels))
    return labelling.suggest_labels(examples, _load_label_model(store))


def label_new_pages(store: Store, pages: DataFrame) -> DataFrame:
    """Predict a label for each ``id`` from its ``title`` and ``content`` using the saved model."""
    return labelling.suggest_labels(
        labelling.build_examples(pages, []), _load_label_model(store)
    ).drop("labelled")


def train_reranker(store: Store, features: DataFrame) -> DataFrame:
    """Train and save a reranker, and return the hits reranked by out-of-fold predictions.

    Each hit is scored by a model that was not trained on its query.
    """
    features = stage(features)
    weights, oof_probability = run_concurrently(
        store.spark,
        lambda: reranking.fit(features),
        lambda: reranking.predict_out_of_fold(features),
    )
    rows = [
        {"feature": feature, "weight": weight} for feature, weight in weights.items()
    ]
    weights_df = create_local_df(store.spark, rows, "feature string, weight double")
    store.replace(tables.RERANKER_WEIGHTS, weights_df)
    return reranking.rerank_by_probability(features, oof_probability)


def rerank_new_hits(store: Store, features: DataFrame) -> DataFrame:
    """Rerank the output of ``build_hit_features`` using the saved model."""
    weights = dict(store.read(tables.RERANKER_WEIGHTS).collect())
    return reranking.rerank_by_probability(features, reranking.probability(weights))


def _load_label_model(store: Store) -> labelling.LabelModel:
    return labelling.LabelModel(
        store.read(tables.LABEL_CLASSES), store.read(tables.LABEL_TERMS)
    )
