"""Fit and persist vector search indexes, topic clusters and a projection.

Each is fitted on a corpus of valid vectors, one per ``chunk_id``.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wikiloom.functions.vectors import from_matrix, to_matrix
from wikiloom.operators import clustering, compression
from wikiloom.operators.approximate_search import CellIndex
from wikiloom.operators.product_codes import BYTE_VALUES, Codebook, PQIndex
from wikiloom.operators.pruned_search import assign_ring
from wikiloom.operators.relational import sample_deterministically
from wikiloom.plans import tables
from wikiloom.settings import AnnConfig, ProductQuantizationConfig
from wikiloom.sources.scratch import stage, stage_and_count
from wikiloom.sources.store import Store

_SAMPLES_PER_CELL = 64


def build_index(
    store: Store,
    name: str,
    corpus: DataFrame,
    dimension: int,
    settings: AnnConfig = AnnConfig(),
) -> CellIndex:
    """Write an index for approximate and pruned search to the tables ``name`` and ``name_cells``."""
    corpus, num_vectors = stage_and_count(corpus)
    # The default balances the cost of selecting cells against that of probing about four of them.
    num_cells = settings.cells or max(math.isqrt(4 * num_vectors), 1)
    centroids = clustering.approximate_centres(
        corpus, num_cells, dimension, settings.passes
    )
    assigned = corpus.withColumn("cell", clustering.nearest_cluster(centroids))
    assigned = assigned.withColumn("ring", assign_ring(centroids))
    with store.update() as txn:
        # Rebalancing keeps each cell in a few files while still splitting very large cells.
        txn.replace(
            name,
            assigned.hint("rebalance", "cell").sortWithinPartitions("cell", "ring"),
        )
        txn.replace(
            f"{name}_cells", _matrix_to_dataframe(store, centroids, "cell", "centre")
        )
    return open_index(store, name, dimension)


def open_index(store: Store, name: str, dimension: int) -> CellIndex:
    """Load an index, recomputing cell sizes because a purge may have removed vectors."""
    cells = store.read(f"{name}_cells").toArrow().sort_by("cell")
    centroids = (
        to_matrix(cells["centre"]) if cells.num_rows else np.empty((0, dimension))
    )
    return CellIndex(
        store.read(name),
        centroids,
        _count_vectors_per_cell(store.read(name), len(centroids)),
    )


def build_pq_index(
    store: Store,
    corpus: DataFrame,
    dimension: int,
    settings: ProductQuantizationConfig = ProductQuantizationConfig(),
) -> PQIndex:
    """Write a product quantization index: vectors with codes and cells, codebook, and centroids.

    The index uses the codebook's 256 coarse cells, or sqrt(vector count) cells if that is larger.
    In the latter case, the centroids are fitted on a sample of about 64 vectors per cell.
    """
    corpus, num_vectors = stage_and_count(corpus)
    codebook = Codebook.fit(corpus, num_vectors, dimension, settings)
    encoded = codebook.encode(corpus)
    centroids = codebook.coarse_centres
    if (num_cells := math.isqrt(num_vectors)) > BYTE_VALUES:
        sampled_rows = sample_deterministically(
            corpus, "chunk_id", _SAMPLES_PER_CELL * num_cells, num_vectors
        )
        sample = stage(
            sampled_rows.repartition(
                store.spark.sparkContext.defaultParallelism, "chunk_id"
            )
        )
        centroids = clustering.approximate_centres(
            sample, num_cells, dimension, AnnConfig.passes
        )
        encoded = encoded.withColumn(
            "cell", clustering.nearest_cluster(centroids).cast("int")
        )
    entries = codebook.entries.reshape(-1, dimension)
    tables_to_write = {
        tables.CODED_VECTORS: encoded.hint("rebalance", "cell").sortWithinPartitions(
            "cell"
        ),
        tables.CODED_CELLS: _matrix_to_dataframe(store, centroids, "cell", "centre"),
        tables.CODEBOOK: _matrix_to_dataframe(store, entries, "entry", "vector"),
    }
    with store.update() as txn:
        txn.replace_all(tables_to_write)
    return open_pq_index(store)


def open_pq_index(store: Store) -> PQIndex:
    """Load the PQ index, falling back to the coarse centroids if no centroid table exists."""
    entries = to_matrix(
        store.read(tables.CODEBOOK).toArrow().sort_by("entry")["vector"]
    )
    codebook = Codebook(entries.reshape(-1, BYTE_VALUES, entries.shape[1]))
    vectors = store.read(tables.CODED_VECTORS)
    centroids = codebook.coarse_centres
    if tables.CODED_CELLS in store:
        centroids = to_matrix(
            store.read(tables.CODED_CELLS).toArrow().sort_by("cell")["centre"]
        )
    return PQIndex(
        vectors, centroids, _count_vectors_per_cell(vectors, len(centroids)), codebook
    )


def cluster_topics(
    store: Store, corpus: DataFrame, num_topics: int, dimension: int
) -> DataFrame:
    """Cluster the corpus, save the centroids, and return each vector's cluster assignment."""
    corpus, num_vectors = stage_and_count(corpus)
    model = clustering.fit_kmeans(corpus, num_vectors, num_topics, dimension)
    store.replace(
        tables.TOPIC_CENTRES,
        _matrix_to_dataframe(store, model.centres, "cluster_id", "centre"),
    )
    return model.assign(corpus)


def fit_projection(
    store: Store, corpus: DataFrame, dimension: int, num_components: int
) -> None:
    """Compute and save the top ``num_components`` principal directions of the corpus."""
    directions = compression.compute_principal_directions(
        corpus, dimension, num_components
    )
    store.replace(
        tables.PROJECTION, _matrix_to_dataframe(store, directions, "axis", "direction")
    )


def apply_projection(store: Store, vectors: DataFrame) -> DataFrame:
    """Project valid chunk or question vectors onto the saved principal directions."""
    directions = store.read(tables.PROJECTION).toArrow().sort_by("axis")["direction"]
    return compression.project(vectors, to_matrix(directions))


def _count_vectors_per_cell(vectors: DataFrame, num_cells: int) -> np.ndarray:
    counts = vectors.groupBy("cell").count().toArrow()
    sizes = np.zeros(num_cells, int)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _matrix_to_dataframe(
    store: Store, matrix: np.ndarray, index_column: str, vector_column: str
) -> DataFrame:
    arrow_table = pa.table(
        {index_column: np.arange(len(matrix)), vector_column: from_matrix(matrix)}
    )
    return store.spark.createDataFrame(arrow_table).coalesce(1)
