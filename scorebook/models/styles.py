"""Batting styles: k-means clustering on each batter's share of dot balls, fours and sixes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
)

from scorebook.functions.cricket import is_ball_faced
from scorebook.operators.clustering import k_means, find_nearest_centre
from scorebook.schemas import DELIVERY_FACT
from scorebook.sources.scratch import materialize
from scorebook.sources.warehouse import open_warehouse

STYLES = 4
MIN_BALLS = 60
SHARES = {"dot_share": 0, "four_share": 4, "six_share": 6}


def batter_styles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster batters who faced at least ``MIN_BALLS`` balls into four styles, numbered by ascending share of sixes."""
    balls_faced = (
        open_warehouse(spark, folder)
        .read(DELIVERY_FACT)
        .filter(col("runs").isNotNull() & is_ball_faced())
    )
    shares = [
        (count_if(col("runs") == runs) / count("*")).alias(name)
        for name, runs in SHARES.items()
    ]
    batters = materialize(
        balls_faced.groupBy("batter_id")
        .agg(count("*").alias("balls"), *shares)
        .filter(col("balls") >= MIN_BALLS),
        "batters",
    )
    points = batters.withColumn("point", _standardize_features(batters))
    weighted_points = materialize(
        points.groupBy("point").agg(count("*").alias("weight")), "points"
    )
    centres = k_means(weighted_points, STYLES, len(SHARES))
    if not centres:
        return batters.withColumn("style", lit(1))
    clusters_by_six_share = sorted(
        range(1, len(centres) + 1), key=lambda cluster_id: centres[cluster_id - 1][::-1]
    )
    style = array_position(
        lit(clusters_by_six_share), find_nearest_centre(centres)
    ).cast("int")
    return points.select(*batters.columns, style.alias("style"))


def _standardize_features(batters: DataFrame) -> Column:
    stats = batters.agg(
        *(struct(avg(name), stddev_pop(name)) for name in SHARES)
    ).first()
    return array(
        *(
            (
                (col(name) - round(mean, 12)) / round(stddev, 12)
                if stddev and stddev > 1e-9
                else lit(0.0)
            )
            for name, (mean, stddev) in zip(SHARES, stats)
        )
    )
