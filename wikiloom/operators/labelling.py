"""Label suggestion using naive Bayes over each page's distinct terms.

The model is a table of counts. Subtracting a page's own counts gives exactly the model trained
without its labels, so a single pass yields a leave-one-out prediction for every labelled page.

Terms are hashed into a fixed number of buckets. This bounds the model size regardless of the
vocabulary, so the model can be broadcast and pages scored without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    transform,
    zeroifnull,
)

from wikiloom.functions.text import distinct_terms, normalize_search_text, prepend_title
from wikiloom.functions.vectors import to_matrix

# A page's classes are stored as a bitmask in a single long.
MAX_CLASSES = 63
# At MAX_CLASSES, the count matrix takes 64 MiB.
NUM_HASH_BUCKETS = 2**17
# Interpolation weight of per-class term frequencies against corpus-wide frequencies.
_CLASS_WEIGHT = 0.3
# Terms are far from independent. Dividing scores by the term count raised to this power calibrates
# the confidence without changing the predicted label.
_DAMPING_POWER = 0.25
_PRIOR_PAGES = 0.01


@dataclass(frozen=True)
class LabelModel:
    """A trained naive Bayes model, stored as two count tables.

    ``classes`` has one row per ``label``: its ``class_id``, its ``pages`` and ``terms`` counts, and
    the corpus-wide term count ``all_terms``. ``terms`` has one row per ``term`` hash bucket, with
    its document frequency overall (``pages``) and per class (``class_pages``).
    """

    classes: DataFrame
    terms: DataFrame


def most_common_labels(pages: DataFrame, count: int) -> dict[str, int]:
    """Return the top ``count`` labels and their page counts, most frequent first."""
    if not 1 <= count <= MAX_CLASSES:
        raise ValueError(
            f"the number of classes must be from 1 to {MAX_CLASSES}, not {count}"
        )
    page_labels = pages.select(explode(array_distinct("labels")).alias("label"))
    label_counts = page_labels.filter(col("label") != "").groupBy("label").count()
    return dict(label_counts.orderBy(desc("count"), "label").take(count))


def build_examples(pages: DataFrame, labels: list[str]) -> DataFrame:
    """Encode each page as hashed ``terms`` and a ``classes`` bitmask of its labels.

    Pass an empty ``labels`` list for pages that were not in the training set.
    """
    tokens = distinct_terms(normalize_search_text(prepend_title("title", "content")))
    buckets = array_distinct(
        transform(tokens, lambda term: pmod(F.hash(term), lit(NUM_HASH_BUCKETS)))
    )
    class_mask = lit(0).cast("long")
    if labels:
        bits = expr(
            f"transform(sequence(0, {len(labels) - 1}), place -> shiftleft(1L, place))"
        )
        label_bits = map_from_arrays(lit(labels), bits)
        class_mask = aggregate(
            "labels",
            class_mask,
            lambda acc, label: acc.bitwiseOR(zeroifnull(label_bits[label])),
        )
    return pages.select("id", buckets.alias("terms"), class_mask.alias("classes"))


def count_terms(examples: DataFrame, class_count: int) -> DataFrame:
    """Build the model's ``terms`` table from the output of ``build_examples``."""
    class_sums = ", ".join(
        f"sum(bit_get(classes, {bit}))" for bit in range(class_count)
    )
    return (
        examples.select(explode("terms").alias("term"), "classes")
        .groupBy("term")
        .agg(
            F.count("*").alias("pages"),
            expr(f"array({class_sums})").cast("array<long>").alias("class_pages"),
        )
    )


def count_classes(terms: DataFrame, label_counts: dict[str, int]) -> DataFrame:
    """Build the model's ``classes`` table from its ``terms`` table and ``most_common_labels``."""
    class_sums = ", ".join(
        f"zeroifnull(sum(class_pages[{n}]))" for n in range(len(label_counts))
    )
    totals = terms.agg(
        lit(list(label_counts)).cast("array<string>").alias("label"),
        lit(list(label_counts.values())).cast("array<long>").alias("pages"),
        expr(f"array({class_sums})").cast("array<long>").alias("terms"),
        zeroifnull(F.sum("pages")).alias("all_terms"),
    )
    classes = posexplode(arrays_zip("label", "pages", "terms")).alias(
        "class_id", "class"
    )
    return totals.select(classes, "all_terms").select(
        "class_id", "class.*", "all_terms"
    )


def suggest_labels(examples: DataFrame, model: LabelModel) -> DataFrame:
    """Predict the most likely label for each ``build_examples`` row, using leave-one-out counts."""
    classes = sorted(model.classes.take(MAX_CLASSES), key=lambda row: row.class_id)
    is_labelled = (col("classes") != 0).alias("labelled")
    if not classes:
        null_columns = ("string(NULL) AS suggestion", "double(NULL) AS confidence")
        return examples.select("id", is_labelled, *map(expr, null_columns))

    terms = model.terms.toArrow()
    counts = np.zeros((NUM_HASH_BUCKETS, 1 + len(classes)))
    if terms.num_rows:
        counts[terms["term"]] = np.column_stack(
            [terms["pages"], to_matrix(terms["class_pages"])]
        )
    broadcast_counts = examples.sparkSession.sparkContext.broadcast(counts)
    totals = np.array(
        [(row.pages, row.terms, row.all_terms) for row in classes], float
    ).T

    def predict_batch(bucket_lists: pa.Array, class_masks: pa.Array) -> pa.Array:
        membership = class_masks.to_numpy()[:, None] >> np.arange(len(classes)) & 1
        doc_freqs = (
            broadcast_counts.value[buckets.values.to_numpy()]
            for buckets in bucket_lists
        )
        scores = np.array(
            [
                _log_scores(*page, *totals)
                for page in zip(doc_freqs, membership, strict=True)
            ]
        )
        normalizer = np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        labels = pa.array([row.label for row in classes]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, 1 / normalizer], ["suggestion", "confidence"]
        )

    prediction = arrow_udf(predict_batch, "suggestion string, confidence double")(
        "terms", "classes"
    )
    return examples.select("id", is_labelled, prediction.alias("best")).select(
        "id", "labelled", "best.*"
    )


def _log_scores(
    doc_freqs: np.ndarray,
    membership: np.ndarray,
    page_counts: np.ndarray,
    term_counts: np.ndarray,
    total_terms: np.ndarray,
) -> np.ndarray:
    """Return one page's damped score per class: the log prior plus the log-likelihood ratio.

    ``doc_freqs`` has one row per term of the page: its document frequency overall, then per class.
    """
    known_freqs = doc_freqs[doc_freqs[:, 0] > 0]
    likelihood = (known_freqs[:, 1:] - membership) / np.maximum(
        term_counts - membership * len(doc_freqs), 1
    )
    lift = likelihood / (known_freqs[:, :1] / np.maximum(total_terms, 1))
    log_ratio = np.log(_CLASS_WEIGHT * lift + 1 - _CLASS_WEIGHT).sum(axis=0)
    return (np.log(page_counts - membership + _PRIOR_PAGES) + log_ratio) / max(
        len(doc_freqs), 1
    ) ** _DAMPING_POWER
