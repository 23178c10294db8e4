"""Approximate aggregates with documented error bounds, using fixed-size sketches built per task and merged by Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    format_string,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from scorebook.operators.joins import lookup_join
from scorebook.reports.players import get_batter_scores
from scorebook.reports.star import get_matches_with_dates, with_year_and_format
from scorebook.schemas import DELIVERY_FACT
from scorebook.sources.warehouse import open_warehouse

# HyperLogLog with 2^14 registers estimates distinct counts with a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch tracking this many batters has a maximum error of 0.022% of all rows. A batter
# with 0.2% of the rows is therefore always estimated above the threshold, and one below 0.1% never is.
TRACKED_BATTERS = 12_000
FREQUENT_SHARE = 0.0015

# Per-task sketches are first merged into this many buckets, so that no single task has to merge them all.
SKETCH_LOTS = 1024


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct batters, bowlers and matchups per year, and overall by merging the yearly sketches."""
    warehouse = open_warehouse(spark, folder)
    match_years = get_matches_with_dates(warehouse).select(
        "match_id", format_string("%04d", "match_year").alias("period")
    )
    sketch_inputs = {
        "batters": col("batter_id"),
        "bowlers": col("bowler_id"),
        "matchups": xxhash64("batter_id", "bowler_id"),
    }
    matchup_counts = (
        warehouse.read(DELIVERY_FACT)
        .groupBy("match_id", "batter_id", "bowler_id")
        .count()
    )
    yearly_sketches = (
        lookup_join(matchup_counts, match_years, ["match_id"])
        .groupBy("period")
        .agg(
            F.sum("count").alias("delivery_rows"),
            *(
                hll_sketch_agg(column, HLL_LOG_REGISTERS).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
    )
    return (
        yearly_sketches.withColumn("period", explode(array("period", lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("delivery_rows").alias("delivery_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of batters' per-match scores for each match format."""
    warehouse = open_warehouse(spark, folder)
    quantiles = percentile_approx("runs", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        with_year_and_format(get_batter_scores(warehouse), warehouse)
        .groupBy("match_type")
        .agg(count("*").alias("scores"), quantiles.alias("quantiles"))
        .select(
            "match_type",
            "scores",
            *(
                get("quantiles", index).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def approx_frequent_batters(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent batters in a single pass: all with at least 0.2% of delivery rows and none with under 0.1%."""
    max_candidates = int(1 / FREQUENT_SHARE) * 2
    sketch = call_function(
        "approx_top_k_accumulate", col("batter_id"), lit(TRACKED_BATTERS)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(TRACKED_BATTERS)
    )
    top_batters = call_function(
        "approx_top_k_estimate", merged_sketch, lit(max_candidates)
    )
    return (
        open_warehouse(spark, folder)
        .read(DELIVERY_FACT)
        .withColumn("lot", spark_partition_id() % SKETCH_LOTS)
        .groupBy("lot")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy(lit("all"))
        .agg(top_batters.alias("leaders"), F.sum("rows").alias("total_rows"))
        .select(inline("leaders").alias("batter_id", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= FREQUENT_SHARE * col("total_rows"))
    )
