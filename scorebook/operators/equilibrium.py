"""Distributed fixed-point solver for graphs in which each node's value depends on its neighbours' values.

Ratings are one example: a team's rating depends on its results and on the ratings of its opponents.
Each iteration joins the current values to the edges and aggregates per node, so both stay distributed.
They are bucketed on matching keys, so an iteration shuffles only the edges' contributions to the aggregates.
Plain fixed-point iteration converges slowly. Anderson acceleration (Walker and Ni, 2011) starts each iteration
from the best linear combination of the last few, which requires collecting only a few inner products to the driver.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_prepend, col, get, lit

from scorebook.functions.arrays import array_literal
from scorebook.operators.joins import hint_shuffle_hash, lookup_join, select_renamed
from scorebook.sources.scratch import materialize, materialize_buckets

log = logging.getLogger(__name__)

# Number of previous iterations used by Anderson acceleration.
MEMORY = 10
MAX_PASSES = 500

# Use one bucket per core if the edges per bucket stay in this range. Larger buckets aggregate more before the shuffle.
MIN_BUCKET_EDGES = 100_000
MAX_BUCKET_EDGES = 4_000_000


@dataclass(frozen=True)
class Equations:
    """Per-node equations in terms of the node's value ``own`` and its neighbours' values ``theirs``.

    ``sums`` are aggregates over a node's edges. ``step``, ``weight`` and ``error`` are expressions of those
    aggregates and ``own``: ``step`` is the update towards the solution, ``weight`` measures how much evidence
    the node has, and the maximum ``error`` over all nodes bounds every value's distance from the solution.
    The solver converges when that bound is within ``tolerance``. If ``sums_use_own`` is false, the edges are
    aggregated within their existing partitions, without a join to ``own``.
    """

    sums: dict[str, Column]
    step: Column
    weight: Column
    error: Column
    tolerance: float
    sums_use_own: bool = True


def solve(
    edges: DataFrame, node: Sequence[str], other: Sequence[str], equations: Equations
) -> DataFrame:
    """Iterate to convergence and return each node's value ``own`` with its aggregates at that value.

    ``edges`` must contain every edge in both directions. The ``node`` columns identify the source node and
    the ``other`` columns identify its neighbour.
    """
    agg_exprs = [expr.alias(name) for name, expr in equations.sums.items()]
    # Track each node's recent steps and the resulting target values, newest first.
    history = {
        name: F.slice(array_prepend(name, latest), 1, MEMORY)
        for name, latest in {
            "steps": equations.step,
            "targets": col("own") + equations.step,
        }.items()
    }
    inner_products = (
        F.sum(equations.weight * get("steps", 0) * get("steps", lag))
        for lag in range(MEMORY)
    )
    metrics = (
        F.max(equations.error).alias("error"),
        array(*inner_products).alias("products"),
    )

    edges = materialize(edges, "edges")
    num_buckets = _choose_bucket_count(edges)
    edges = materialize_buckets(
        edges.repartition(num_buckets, *other), "edges", num_buckets, other
    )

    def aggregate_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy(*node).agg(*agg_exprs).repartition(num_buckets, *node)

    zero = lit(0.0)
    empty_history = array().cast("array<double>")
    nodes = aggregate_by_node(edges.withColumns({"own": zero, "theirs": zero}))
    nodes = nodes.withColumns(
        {"own": zero, "steps": empty_history, "targets": empty_history}
    )
    gram_matrix = np.zeros((0, 0))

    for iteration in range(1, MAX_PASSES + 1):
        observation = Observation()
        state = materialize_buckets(
            nodes.withColumns(history).observe(observation, *metrics),
            "values",
            num_buckets,
            node,
        )
        error = observation.get["error"] or 0.0
        log.debug("Pass %d is within %g of the solution", iteration, error)
        if error <= equations.tolerance:
            return state.select(*node, "own", *equations.sums)
        gram_matrix = _update_step_history(gram_matrix, observation.get["products"])
        values = _apply_mixing_weights(
            state.select(*node, *history), _solve_mixing_weights(gram_matrix)
        )
        joined_edges = edges.join(
            hint_shuffle_hash(
                select_renamed(values, **dict(zip(other, node)), theirs="own")
            ),
            list(other),
        )
        if equations.sums_use_own:
            joined_edges = lookup_join(joined_edges, values.select(*node, "own"), node)
        nodes = values.join(
            hint_shuffle_hash(aggregate_by_node(joined_edges)), list(node)
        )
    raise RuntimeError(
        f"No solution within {equations.tolerance} after {MAX_PASSES} passes"
    )


def _choose_bucket_count(edges: DataFrame) -> int:
    num_edges = edges.count()
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    return max(
        min(num_cores, num_edges // MIN_BUCKET_EDGES),
        math.ceil(num_edges / MAX_BUCKET_EDGES),
        1,
    )


def _update_step_history(
    gram_matrix: np.ndarray, latest_products: list[float]
) -> np.ndarray:
    """Return the updated Gram matrix (pairwise inner products) of the recent steps, newest first.

    If the step norm has at least doubled, the acceleration overshot, so the history restarts from the latest step.
    """
    num_retained = (
        min(len(gram_matrix), MEMORY - 1)
        if len(gram_matrix) and latest_products[0] < 4 * gram_matrix[0, 0]
        else 0
    )
    updated = np.empty((num_retained + 1, num_retained + 1))
    updated[1:, 1:] = gram_matrix[:num_retained, :num_retained]
    updated[0, :] = updated[:, 0] = latest_products[: num_retained + 1]
    return updated


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimize the norm of the weighted sum of the recent steps."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    similarity = gram_matrix * np.outer(scale, scale) + 1e-12 * np.eye(len(gram_matrix))
    weights = scale * np.linalg.solve(similarity, scale)
    return weights / weights.sum()


def _apply_mixing_weights(state: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``own``, the weighted sum of each node's targets."""
    weighted_sum = F.expr(
        "aggregate(zip_with(targets, mix, (t, w) -> coalesce(t * w, 0)), 0d, (sum, term) -> sum + term)"
    )
    return (
        state.withColumn("mix", array_literal(weights.tolist(), "double"))
        .withColumn("own", weighted_sum)
        .drop("mix")
    )
