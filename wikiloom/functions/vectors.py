"""Column expressions for embeddings, and Arrow/NumPy conversion helpers for use inside tasks."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    expr,
    greatest,
    lit,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

DEFAULT_DIMENSION = 64
USABLE = "usable"


def vector_status(vector: Column, dimension: int = DEFAULT_DIMENSION) -> Column:
    """Classify a vector as ``usable``, ``null_vector``, ``wrong_length``, ``bad_value`` or ``zero``."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    # array_contains returns null, not false, when an array has a null element and no match.
    has_nan_or_null = coalesce(
        array_contains(vector, lit(math.nan).cast("float")), lit(True)
    )
    return (
        when(vector.isNull(), "null_vector")
        .when(size(vector) != dimension, "wrong_length")
        .when(has_nan_or_null | (max_abs == math.inf), "bad_value")
        .when(max_abs == 0, "zero")
        .otherwise(USABLE)
    )


def is_usable_vector(vector: Column, dimension: int = DEFAULT_DIMENSION) -> Column:
    """Check that a vector is finite, nonzero and of the right size, as cosine similarity requires."""
    return vector_status(vector, dimension) == USABLE


def l2_norm(vector: Column) -> Column:
    """Compute the Euclidean norm in double precision."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def cosine_similarity(left: Column, right: Column) -> Column:
    """Compute the cosine similarity of two equal-length vectors in double precision.

    Returns null if either vector is all zeros.
    """
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    dot = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    return try_divide(dot, l2_norm(left) * l2_norm(right))


def vector_sum(column: str, dimension: int, weight: str = "1D") -> Column:
    """Aggregate a vector column into its element-wise sum, scaling each row by ``weight``."""
    sums = ", ".join(f"sum({column}[{i}] * {weight})" for i in range(dimension))
    return expr(f"array({sums})")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity of every row of ``left`` with every row of ``right``."""
    similarities = left @ right.T
    similarities /= np.outer(row_norms(left), row_norms(right))
    return similarities


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(row_dot_products(matrix, matrix))


def row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = row_norms(matrix)
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]
