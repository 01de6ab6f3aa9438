import numpy as np
import pytest

from tests import guarantees
from tests.support import (
    at,
    collect_dicts,
    create_df,
    create_input_df,
    collect_sorted_tuples,
    write_inputs,
)
from wikiloom.models.encoders import Encoder
from wikiloom.operators.approximate_search import approximate_nearest_neighbors
from wikiloom.plans import embed, tables, vector_space
from wikiloom.queries import search, vectors
from wikiloom.settings import ModelConfig, Settings
from wikiloom.sources.store import Store


def make_vector_rows(matrix):
    return [
        {"vector_id": i, "chunk_id": f"c{i}", "embedding": list(vector)}
        for i, vector in enumerate(matrix)
    ]


def create_store_with_chunks(spark, *chunk_ids):
    rows = [
        {"chunk_id": chunk_id, "chunk_text": chunk_id, "built_at": at()}
        for chunk_id in chunk_ids
    ]
    store = Store(spark)
    store.replace(tables.CHUNKS, create_input_df(spark, "wiki_chunks", rows))
    return store


def test_orphan_vectors_abort_the_entire_write(spark):
    store = create_store_with_chunks(spark, "a")
    schema = "chunk_id string, embedding array<float>"
    embed.replace_vectors(
        store, create_df(spark, schema, [("a", [1.0]), (None, [2.0])])
    )
    with pytest.raises(embed.OrphanVectorsError) as exc_info:
        embed.replace_vectors(
            store, create_df(spark, schema, [("a", [3.0]), ("A", [4.0])])
        )
    assert collect_sorted_tuples(exc_info.value.rows) == [("A", [4.0])]
    assert collect_sorted_tuples(Store(spark, store.root).read(tables.VECTORS)) == [
        (None, [2.0]),
        ("a", [1.0]),
    ]


def test_chunk_with_valid_vector_is_not_reencoded(spark):
    class AssertingEncoder(Encoder):
        def encode_batch(self, texts):
            assert "\nkept" not in texts
            return np.full((len(texts), 1), 9.0)

    store = create_store_with_chunks(
        spark, "kept", "kept", "added", "repaired", "refreshed"
    )
    existing_vectors = [
        ("kept", 1.0, 0),
        ("repaired", 1.0, 0),
        ("repaired", 0.0, 0),
        ("refreshed", 1.0, -1),
    ]
    rows = [
        {
            "vector_id": i,
            "chunk_id": chunk_id,
            "embedding": [value],
            "embedded_at": at(days=day_offset),
        }
        for i, (chunk_id, value, day_offset) in enumerate(
            [*existing_vectors, ("unknown", 1.0, 0)]
        )
    ]
    store.replace(tables.VECTORS, create_input_df(spark, "chunk_embeddings", rows))
    result_df = embed.embed_changed(
        store, Settings(models=ModelConfig(AssertingEncoder(), dimension=1))
    )
    assert collect_sorted_tuples(result_df, "chunk_id", "action", "embedding") == [
        ("added", "added", [9.0]),
        ("kept", "kept", [1.0]),
        ("refreshed", "refreshed", [9.0]),
        ("repaired", "repaired", [9.0]),
    ]


@pytest.mark.parametrize("rare_directions", [2, 15, 40])
def test_rare_directions_get_clusters_despite_many_duplicates(
    spark, tmp_path, rare_directions
):
    directions = np.random.default_rng(0).normal(size=(rare_directions + 1, 64))
    matrix = np.vstack([directions, np.tile(2 * directions[0], (6000, 1))])
    data_dir = write_inputs(tmp_path, chunk_embeddings=make_vector_rows(matrix))
    output_dir = tmp_path / "store"
    rows = collect_dicts(
        vectors.cluster_chunk_vectors(spark, data_dir, output=output_dir)
    )
    guarantees.cluster_chunk_vectors(data_dir, rows)
    assert Store(spark, output_dir).count(tables.TOPIC_CENTRES) == min(
        rare_directions + 1, 16
    )


def test_approximate_search_maintains_recall_on_unclustered_data_and_index_is_reusable(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    corpus = rng.normal(size=(2500, 64))
    query_vectors = rng.normal(size=(700, 64))
    ask_rows = [
        {"ask_id": i, "embedding": list(vector)}
        for i, vector in enumerate(query_vectors)
    ]
    data_dir = write_inputs(
        tmp_path, chunk_embeddings=make_vector_rows(corpus), ask_log=ask_rows
    )
    rows = collect_dicts(
        search.approx_top_k(spark, data_dir, output=tmp_path / "store")
    )
    guarantees.approx_top_k(data_dir, rows)

    index = vector_space.open_index(
        Store(spark, tmp_path / "store"), tables.CHUNK_INDEX, 64
    )
    question_df = create_df(
        spark, "question_id long, embedding array<float>", [(1, list(corpus[77]))]
    )
    assert collect_sorted_tuples(
        approximate_nearest_neighbors(question_df, index, 1)
    ) == [(1, 1, "c77", 1.0)]


def test_questions_use_same_projection_as_chunks(spark, tmp_path):
    matrix = np.random.default_rng(0).normal(size=(100, 64))
    data_dir = write_inputs(tmp_path, chunk_embeddings=make_vector_rows(matrix))
    reduced_df = vectors.reduce_embeddings(spark, data_dir, output=tmp_path / "store")
    question_df = create_df(
        spark, "question_id long, embedding array<float>", [(1, list(4 * matrix[3]))]
    )
    projected_df = vector_space.apply_projection(
        Store(spark, tmp_path / "store"), question_df
    )
    assert collect_sorted_tuples(projected_df, "reduced") == collect_sorted_tuples(
        reduced_df.filter("chunk_id = 'c3'"), "reduced"
    )
