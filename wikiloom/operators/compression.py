"""Compression that approximately preserves cosine similarity, for valid vectors by ``chunk_id``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from wikiloom.functions.vectors import (
    from_matrix,
    row_dot_products,
    to_matrix,
    normalize_rows,
    vector_sum,
)

_MAX_QUANTIZED_VALUE = 127


def quantize(vectors: DataFrame) -> DataFrame:
    """Quantize to int8 ``codes`` with scale ``step``; ``fidelity`` is the cosine to the original."""
    quantize_udf = arrow_udf(
        _quantize_batch, "step double, codes array<tinyint>, fidelity double"
    )
    return _expand_struct(vectors, quantize_udf("embedding"))


def compute_principal_directions(
    vectors: DataFrame, dimension: int, num_components: int
) -> np.ndarray:
    """Return the top ``num_components`` principal directions of the normalized vectors, as rows.

    Vectors are not mean-centred, since that would change their cosine similarities. A single pass
    accumulates the ``dimension`` x ``dimension`` Gram matrix, whose top eigenvectors are returned.
    """
    if not 1 <= num_components <= dimension:
        raise ValueError(f"cannot keep {num_components} of {dimension} dimensions")

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimension, dimension))
        for batch in batches:
            unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
            gram += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"line": np.arange(dimension), "products": from_matrix(gram)}
        )

    gram_rows = (
        vectors.select("embedding")
        .mapInArrow(compute_partial_gram, "line long, products array<double>")
        .groupBy("line")
        .agg(vector_sum("products", dimension).alias("products"))
        .toArrow()
        .sort_by("line")
    )
    gram = to_matrix(gram_rows["products"]) if gram_rows.num_rows else np.eye(dimension)
    return np.ascontiguousarray(
        np.linalg.eigh(gram).eigenvectors.T[::-1][:num_components]
    )


def project(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """Normalize and project ``embedding`` into ``reduced``, with its squared norm in ``retained``."""

    def project_batch(embeddings: pa.Array) -> pa.Array:
        # Unlike matmul, einsum gives bitwise-identical results for identical rows.
        reduced = np.einsum(
            "ij,kj->ik", normalize_rows(to_matrix(embeddings)), directions
        )
        columns = [
            from_matrix(reduced),
            row_dot_products(reduced, reduced).clip(max=1.0),
        ]
        return pa.StructArray.from_arrays(columns, ["reduced", "retained"])

    project_udf = arrow_udf(project_batch, "reduced array<double>, retained double")
    return _expand_struct(vectors, project_udf("embedding"))


def _expand_struct(vectors: DataFrame, struct_column: Column) -> DataFrame:
    other_columns = [column for column in vectors.columns if column != "embedding"]
    return vectors.select(*other_columns, struct_column.alias("result")).select(
        *other_columns, "result.*"
    )


def _quantize_batch(embeddings: pa.Array) -> pa.Array:
    vectors = to_matrix(embeddings)
    scales = np.abs(vectors).max(axis=1) / _MAX_QUANTIZED_VALUE
    codes = np.rint(vectors / scales[:, None])
    fidelity = row_dot_products(normalize_rows(codes), normalize_rows(vectors))
    columns = [scales, from_matrix(codes.astype(np.int8)), fidelity]
    return pa.StructArray.from_arrays(columns, ["step", "codes", "fidelity"])
