"""Cover tree and dual-tree traversal for finding all pairs that meet a cosine similarity threshold.

Vectors are L2-normalized, so cosine similarity ``c`` corresponds to Euclidean distance ``sqrt(2 - 2c)``.
Each node is a ball centred on one of its points. Its children cover it with balls of at most half its scale,
whose centres are separated by more than that distance; the first child shares the parent's centre
(Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor", 2006).
"""

import math
from typing import NamedTuple

import numpy as np

# A node covers the points in ``[start, end)``, all within ``radius`` of its centre at index ``start``.
NODE = np.dtype(
    [
        ("start", "<i4"),
        ("end", "<i4"),
        ("radius", "<f8"),
        ("first_child", "<i4"),
        ("children", "<i4"),
    ]
)

# Nodes with at most this many points get one leaf child per point.
_FEW = 8

# Tolerance for floating-point error in distances. Bounds only decide a pair if they clear the threshold by this margin.
_SLACK = 1e-6

_CENTRES_AT_ONCE = 64


class CoverTree(NamedTuple):
    """Finite, non-zero vectors in tree order, and the node array with the root first."""

    vectors: np.ndarray
    nodes: np.ndarray


def build_tree(vectors: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree and return it with the permutation that puts ``vectors`` in tree order."""
    points = _normalize(vectors)
    order = np.arange(len(vectors))
    node_ranges, nodes = [(0, len(vectors))], []
    for start, end in node_ranges:
        members = order[start:end]
        radius = 0.0
        child_sizes = []
        if len(members) > 1:
            radius = _distances(points[members[:1]], points[members]).max()
            child_sizes = [1] * len(members)
        if len(members) > _FEW and radius > 4 * _SLACK:
            half_scale = 2.0 ** (math.ceil(math.log2(radius - _SLACK)) - 1)
            assignments = _assign_centres(points[members], half_scale)
            members[:] = members[np.argsort(assignments, kind="stable")]
            child_sizes = np.unique(assignments, return_counts=True)[1].tolist()
        nodes.append((start, end, radius, len(node_ranges), len(child_sizes)))
        for size in child_sizes:
            node_ranges.append((start, start := start + size))
    return CoverTree(vectors[order], np.array(nodes, NODE)), order


def compute_adjacency(
    left: CoverTree, right: CoverTree, threshold: float
) -> np.ndarray:
    """Return a boolean matrix of the ``left`` and ``right`` vector pairs with cosine similarity >= ``threshold``.

    A node pair is pruned if its balls are too far apart, and all its points are linked if they are close
    enough. Otherwise the node with the larger radius is expanded. Borderline pairs fall back to computing
    the cosine similarity directly.
    """
    adjacency = np.zeros((len(left.vectors), len(right.vectors)), bool)
    left_points = _normalize(left.vectors)
    right_points = _normalize(right.vectors)
    max_distance = cosine_to_distance(threshold)
    stack = [(left.nodes[:1], right.nodes[:1])]
    while stack:
        left_nodes, right_nodes = stack.pop()
        margin = (
            _distances(
                left_points[left_nodes["start"]], right_points[right_nodes["start"]]
            )
            - max_distance
        )
        rows, columns = np.nonzero(
            margin - left_nodes["radius"][:, None] <= right_nodes["radius"] + _SLACK
        )
        left_candidates = left_nodes[rows]
        right_candidates = right_nodes[columns]
        all_match = (
            margin[rows, columns]
            + left_candidates["radius"]
            + right_candidates["radius"]
            <= -_SLACK
        )
        both_leaves = (left_candidates["children"] == 0) & (
            right_candidates["children"] == 0
        )

        adjacency[
            left_candidates["start"][all_match], right_candidates["start"][all_match]
        ] = True
        block_match = all_match & ~both_leaves
        for (row_start, row_end, *_), (col_start, col_end, *_) in zip(
            left_candidates[block_match].tolist(),
            right_candidates[block_match].tolist(),
        ):
            adjacency[row_start:row_end, col_start:col_end] = True
        for row, column in zip(
            left_candidates["start"][both_leaves & ~all_match],
            right_candidates["start"][both_leaves & ~all_match],
        ):
            adjacency[row, column] = (
                _cosine_similarity(left.vectors[row], right.vectors[column])
                >= threshold
            )

        undecided = ~all_match & ~both_leaves
        expand_left = (left_candidates["children"] > 0) & (
            left_candidates["radius"] >= right_candidates["radius"]
        )
        for row, paired_indices in _group_by_key(
            rows, columns, undecided & expand_left
        ):
            stack.append(
                (_get_children(left, left_nodes[row]), right_nodes[paired_indices])
            )
        for column, paired_indices in _group_by_key(
            columns, rows, undecided & ~expand_left
        ):
            stack.append(
                (left_nodes[paired_indices], _get_children(right, right_nodes[column]))
            )
    return adjacency


def cosine_to_distance(cosine: float) -> float:
    return math.sqrt(2 - 2 * cosine)


def get_bounding_ball(tree: CoverTree) -> tuple[np.ndarray, float]:
    """Return the centre and radius of a ball guaranteed to contain all of the tree's normalized vectors."""
    return _normalize(tree.vectors[:1])[0], tree.nodes["radius"][0] + _SLACK


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Return each point's centre index: the first point within ``radius`` not covered by an earlier centre."""
    assignments = np.full(len(points), -1)
    while len(uncovered := np.flatnonzero(assignments < 0)):
        candidates = uncovered[:_CENTRES_AT_ONCE]
        for candidate, within_radius in zip(
            candidates, _distances(points[candidates], points[uncovered]) <= radius
        ):
            if assignments[candidate] < 0:
                neighbours = uncovered[within_radius]
                assignments[neighbours[assignments[neighbours] < 0]] = assignments[
                    candidate
                ] = candidate
    return assignments


def _get_children(tree: CoverTree, node: np.void) -> np.ndarray:
    return tree.nodes[node["first_child"] : node["first_child"] + node["children"]]


def _group_by_key(keys: np.ndarray, values: np.ndarray, mask: np.ndarray) -> zip:
    order = np.argsort(keys[mask], kind="stable")
    unique_keys, group_starts = np.unique(keys[mask][order], return_index=True)
    return zip(unique_keys, np.split(values[mask][order], group_starts[1:]))


def _distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_distances = (some * -2) @ others.T
    squared_distances += 2
    return np.sqrt(
        np.maximum(squared_distances, 0, out=squared_distances), out=squared_distances
    )


def _cosine_similarity(one: np.ndarray, other: np.ndarray) -> float:
    one, other = _rescale(one), _rescale(other)
    return one @ other / (math.sqrt(one @ one) * math.sqrt(other @ other))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1],
    )
