"""Test cover trees and embedding groups against a brute-force cosine similarity matrix."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scorebook.llm import cover_tree, embeddings, queries
from scorebook.llm.embeddings import find_embedding_groups, find_embedding_pairs
from tests.llm.corpus import (
    add_conflicting_columns,
    create_df,
    sort_rows,
    min_connected_ids,
    collect_sorted,
)

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def generate_clusters(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate clustered vectors with varying noise levels and magnitudes, including exact duplicates."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dimensions))[rng.integers(6, size=count)]
    noise = rng.normal(size=(count, dimensions)) * rng.choice(
        [0, 1e-4, 0.05, 0.3, 1], (count, 1)
    )
    return ((centres + noise) * rng.choice([1, 1, 1e-20, 1e20], (count, 1))).astype(
        np.float32
    )


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left.astype(float)
    right = right.astype(float)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def reference_similarity_groups(rows: list[tuple], threshold: float) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (cosine_similarities(vectors, vectors) >= threshold) & (
        labels[:, None] == labels
    )
    group_ids = min_connected_ids(ids.tolist(), zip(*np.nonzero(adjacency)))
    return sort_rows(
        zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            group_ids,
            (ids == group_ids).tolist(),
        )
    )


@pytest.mark.parametrize("dimensions", [1, 2, 5, 64])
@pytest.mark.parametrize("threshold", [-0.2, 0.93, 0.9999])
def test_tree_traversal_matches_brute_force_pairs(dimensions, threshold):
    vectors = generate_clusters(dimensions, 700, dimensions)
    (left, _), (right, _) = cover_tree.build_tree(vectors[:400]), cover_tree.build_tree(
        vectors[400:]
    )
    assert (
        cover_tree.compute_adjacency(left, right, threshold)
        == (cosine_similarities(left.vectors, right.vectors) >= threshold)
    ).all()


def test_children_cover_their_parent_at_half_its_scale():
    tree, order = cover_tree.build_tree(generate_clusters(7, 900, 3))
    distances = np.sqrt(
        np.maximum(2 - 2 * cosine_similarities(tree.vectors, tree.vectors), 0)
    )
    assert sorted(order) == list(range(900))
    for start, end, radius, first_child, num_children in tree.nodes.tolist():
        children = tree.nodes[first_child : first_child + num_children]
        assert distances[start, start:end].max() <= radius + 1e-7
        if num_children:
            assert [*children["start"], end] == [start, *children["end"]]
            assert (
                children["radius"].max()
                <= 2.0 ** np.ceil(np.log2(max(radius, 1e-9))) / 2 + 1e-7
            )


def test_bounds_prune_most_distance_computations_in_low_dimensions(monkeypatch):
    tree, _ = cover_tree.build_tree(np.random.default_rng(8).normal(size=(1500, 3)))
    pair_counts = []
    compute_distances = cover_tree._distances
    monkeypatch.setattr(
        cover_tree,
        "_distances",
        lambda a, b: pair_counts.append(len(a) * len(b)) or compute_distances(a, b),
    )
    cover_tree.compute_adjacency(tree, tree, 0.99)
    assert sum(pair_counts) < 0.1 * 1500**2


def test_groups_and_pairs_match_reference_across_blocks(spark):
    vectors = generate_clusters(9, 300, 6)
    rows = [
        (7 * n % 300, vector.tolist(), int(n % 5 == 0))
        for n, vector in enumerate(vectors)
    ]
    assert collect_sorted(
        find_embedding_groups(
            create_df(spark, rows, VECTOR_SCHEMA), 0.93, block_vectors=25
        )
    ) == reference_similarity_groups(rows, 0.93)

    distinct = np.unique(vectors, axis=0)
    pairs_df = find_embedding_pairs(
        create_df(
            spark, [(n, v.tolist(), 0) for n, v in enumerate(distinct)], VECTOR_SCHEMA
        ),
        0.93,
        block_vectors=40,
    )
    assert (
        sorted(map(sorted, pairs_df.collect()))
        == np.argwhere(
            np.triu(cosine_similarities(distinct, distinct) >= 0.93, 1)
        ).tolist()
    )


def test_handles_edge_case_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0, 0.0, 0.0], 1),
        (None, [-1.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (2, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (3, [5.0, -0.0], 1),
        (None, [1.0, 0.1], 1),
    ]
    groups_df = find_embedding_groups(
        add_conflicting_columns(
            create_df(spark, rows, VECTOR_SCHEMA), "vector", "id", "kept"
        ),
        0.93,
    )
    assert collect_sorted(groups_df) == sort_rows(
        [
            *singletons,
            (2, 3, 2, True),
            (2, 3, 2, True),
            (3, 3, 2, False),
            (None, 3, 2, False),
        ]
    )


def test_handles_empty_input(spark):
    assert (
        find_embedding_groups(create_df(spark, [], VECTOR_SCHEMA), 0.93).collect() == []
    )


def test_near_dedup_query_matches_reference(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(data_dir / "sf0.001/embeddings.parquet").to_pylist()
    ]
    assert collect_sorted(
        queries.embedding_near_dedup(spark, str(data_dir / "sf0.001"))
    ) == reference_similarity_groups(rows, 0.93)


def test_trees_of_distant_clusters_are_not_compared(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)

    def count_comparisons(*args):
        comparison_count.add(1)
        return embeddings._tallies(*args)

    monkeypatch.setattr(embeddings, "_tallies", count_comparisons)
    centres = np.repeat([[1, 1, 1], [1, -1, -1], [-1, 1, -1], [-1, -1, 1]], 20, axis=0)
    vectors = centres + np.random.default_rng(14).normal(0, 0.01, centres.shape)
    vectors_df = create_df(
        spark,
        [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)],
        VECTOR_SCHEMA,
    )
    assert (
        find_embedding_groups(vectors_df, 0.93, block_vectors=10)
        .filter("kept and n_links = 19")
        .count()
        == 4
    )
    assert comparison_count.value == 4 * 3
