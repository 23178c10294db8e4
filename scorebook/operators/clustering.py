"""Deterministic k-means on Spark, with results that are independent of partitioning.

Multiple initializations (starts) share each pass, and only their centres are collected to the driver. Sampling
uses hashes of the points, and coordinates are summed as decimals, which is exact in any order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    get,
    inline,
    lit,
    log,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from scorebook.functions.arrays import array_literal, array_sum

Centres = tuple[tuple[float, ...], ...]


def k_means(points: DataFrame, k: int, dimensions: int, num_starts: int = 6) -> Centres:
    """Run Lloyd's algorithm on distinct points (``point``, ``weight``) and return the lowest-cost centres.

    No cluster is empty. Returns ``k`` centres, unless there are fewer than ``k`` points.
    """
    active_starts: dict[int, Centres] = dict.fromkeys(range(num_starts), ())
    visited, converged = set(), []
    while active_starts := _seed_missing_centres(points, active_starts, k):
        visited.update(active_starts.items())
        for start, (cost, means) in _compute_cluster_means(
            points, active_starts, dimensions
        ).items():
            if (start, means) in visited:
                centres = active_starts.pop(start)
                converged.append(
                    (cost, centres if len(centres) == len(means) else means)
                )
            else:
                # With fewer than k points, each is resampled next to its rounded mean, so only the means repeat.
                visited.add((start, means))
                active_starts[start] = means
    return min(converged, default=(0, ()))[1]


def find_nearest_centre(centres: Centres) -> Column:
    """Return the 1-based index of the centre nearest to ``point``, breaking ties by lowest index."""
    distances = _distances(array_literal(centres, "array<double>"))
    return array_position(distances, array_min(distances)).cast("int")


def _seed_missing_centres(
    points: DataFrame, centres_by_start: dict[int, Centres], k: int
) -> dict[int, Centres]:
    """Sample missing centres with k-means++, weighting each point by its squared distance to the nearest centre."""
    centres_by_start = dict(centres_by_start)
    while incomplete_starts := {
        start: centres
        for start, centres in centres_by_start.items()
        if len(centres) < k
    }:
        uniform = (
            pmod(xxhash64("point", "start", size("distances")), lit(2**52)) + 0.5
        ) / 2**52
        sampling_weight = col("weight") * coalesce("distance", lit(1.0))
        candidates = (
            _assign_points(points, incomplete_starts)
            .filter(sampling_weight > 0)
            .groupBy("start")
        )
        samples = candidates.agg(
            F.min(struct(-log(uniform) / sampling_weight, "point"))["point"]
        ).collect()
        if not samples:
            break
        for start, point in samples:
            centres_by_start[start] += (tuple(point),)
    return {start: centres for start, centres in centres_by_start.items() if centres}


def _compute_cluster_means(
    points: DataFrame, centres_by_start: dict[int, Centres], dimensions: int
) -> dict[int, tuple[float, Centres]]:
    """Return the weighted sum of squared distances and the means of the non-empty clusters for each start."""

    def weighted_sum(value: Column) -> Column:
        return F.sum((col("weight") * value).cast("decimal(38,15)")).cast("double")

    mean = array(
        *(
            weighted_sum(get("point", axis)) / F.sum("weight")
            for axis in range(dimensions)
        )
    )
    clusters = _assign_points(points, centres_by_start).groupBy(
        "start", array_position("distances", col("distance"))
    )
    results = dict.fromkeys(centres_by_start, (0.0, ()))
    for start, _, cost, centre in sorted(
        clusters.agg(weighted_sum(col("distance")), mean).collect()
    ):
        results[start] = (results[start][0] + cost, (*results[start][1], tuple(centre)))
    return results


def _assign_points(
    points: DataFrame, centres_by_start: dict[int, Centres]
) -> DataFrame:
    """Return one row per point and ``start``, with squared ``distances`` to that start's centres and their minimum."""
    starts = [
        {"start": start, "centres": centres}
        for start, centres in centres_by_start.items()
    ]
    exploded_starts = inline(
        array_literal(starts, "struct<start:int,centres:array<array<double>>>")
    )
    return (
        points.select("point", "weight", exploded_starts)
        .withColumn("distances", _distances(col("centres")))
        .withColumn("distance", array_min("distances"))
    )


def _distances(centres: Column) -> Column:
    def squared_distance(centre: Column) -> Column:
        return array_sum(
            zip_with("point", centre, lambda x, y: x - y),
            lambda diff: diff * diff,
            "double",
        )

    return transform(centres, squared_distance)
