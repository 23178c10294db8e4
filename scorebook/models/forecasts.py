"""In-play forecasts for limited-overs matches, trained on earlier matches and applied to later ones.

Features only use data available at the end of each over, so the saved models can score a live match.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    lit,
    when,
)

from scorebook.functions.cricket import NOT_AVAILABLE, sum_or_zero
from scorebook.models.linear import LinearModel
from scorebook.operators.balls import aggregate_overs
from scorebook.operators.joins import hint_shuffle_hash, lookup_join
from scorebook.operators.versions import get_first_document_rows, get_first_documents
from scorebook.schemas import DELIVERY_CLEAN, LINEAGE, MATCH_KEY, MATCH_CLEAN
from scorebook.sources.scratch import materialize
from scorebook.sources.warehouse import Warehouse, open_warehouse

# Matches before this date are used for training; the rest are scored.
TRAIN_BEFORE = datetime.date(2022, 1, 1)

# Round forecasts to this many decimals to hide floating-point differences caused by summation order across tasks.
DECIMALS = 5

# The spread of the remaining runs grows with the square root of the overs left, so margins are scaled by it.
CHASE_MODEL = LinearModel(
    "chase_model",
    {
        "pressure": "greatest(needed, 0) / sqrt(overs_left)",
        "time": "sqrt(overs_left)",
        "time_and_wickets": "sqrt(overs_left) * wickets_left",
        "time_and_format": "sqrt(overs_left) * ln(overs)",
        "time_and_pitch": "sqrt(overs_left) * greatest(target, 0) / overs",
        "time_and_pace": "sqrt(overs_left) * greatest(score, 0) / (greatest(over_no, 0) + 5)",
        "needed_per_wicket": "sqrt(greatest(needed, 0) / (wickets_left + 1))",
        "required_rate": "ln(1 + greatest(needed, 0) / overs_left)",
        "wickets": "ln(1 + wickets_left)",
    },
    family="binomial",
    penalty=2.0,
)

# Predicts the run rate of the second half of an innings.
SECOND_HALF_MODEL = LinearModel(
    "second_half_model",
    {
        "format": "ln(overs + 1)",
        "pace": "halfway_score / greatest(halfway, 1)",
        "pace_and_format": "halfway_score / greatest(halfway, 1) * ln(overs + 1)",
        "wickets": "least(wickets, 10)",
        "collapse": "pow(least(wickets, 10), 2) * ln(overs + 1)",
    },
    family="gaussian",
    penalty=2.0,
)


def build_chase_features(warehouse: Warehouse) -> DataFrame:
    """Build end-of-over chase features for matches with a winner, excluding the last scheduled over."""
    deliveries = warehouse.read(DELIVERY_CLEAN)
    is_first_innings = col("innings_no") == 1
    is_second_innings = col("innings_no") == 2
    chases = (
        aggregate_overs(deliveries)
        .filter(is_first_innings | is_second_innings)
        .withColumn(
            "target",
            F.sum(when(is_first_innings, col("over_runs"))).over(
                Window.partitionBy(MATCH_KEY)
            )
            + 1,
        )
        .filter(is_second_innings & col("target").isNotNull())
    )
    innings = deliveries.select(
        MATCH_KEY, *LINEAGE, "innings_no", "team_name"
    ).distinct()
    second_innings = get_first_document_rows(innings).filter(is_second_innings)
    chasing_teams = second_innings.groupBy(MATCH_KEY).agg(
        F.max("team_name").alias("chaser")
    )
    results = lookup_join(
        _read_limited_overs_matches(warehouse).filter(col("winner") != NOT_AVAILABLE),
        chasing_teams,
        [MATCH_KEY],
    )
    return (
        lookup_join(chases, results, [MATCH_KEY])
        .filter(col("over_no") < col("overs"))
        .select(
            MATCH_KEY,
            "event_date",
            "over_no",
            "target",
            "score",
            greatest("overs", lit(1)).alias("overs"),
            (col("target") - col("score")).alias("needed"),
            (col("overs") - col("over_no")).alias("overs_left"),
            greatest(10 - col("wickets"), lit(0)).alias("wickets_left"),
            (col("winner") == col("chaser")).alias("chaser_won"),
        )
    )


def score_chases(warehouse: Warehouse, features_df: DataFrame) -> DataFrame:
    """Predict the chasing team's win probability with the saved model, defaulting to 0.5 if it is untrained."""
    log_odds = coalesce(CHASE_MODEL.prediction(warehouse), lit(0.0))
    probability = F.round(1 / (1 + exp(-log_odds)), DECIMALS)
    return features_df.select(
        MATCH_KEY, "over_no", "chaser_won", probability.alias("win_probability")
    )


def chase_win_probability(
    spark: SparkSession, folder: str, train_before: datetime.date = TRAIN_BEFORE
) -> DataFrame:
    """Train and save the chasing team's per-over win probability model, then score the later matches."""
    warehouse = open_warehouse(spark, folder)
    features_df = materialize(build_chase_features(warehouse), "chases")
    CHASE_MODEL.fit(
        warehouse,
        features_df.filter(col("event_date") < train_before),
        col("chaser_won"),
    )
    return score_chases(
        warehouse, features_df.filter(col("event_date") >= train_before)
    )


def build_halfway_features(warehouse: Warehouse) -> DataFrame:
    """Build halfway features and the final score for each first innings that reached half of its overs."""
    matches = _read_limited_overs_matches(warehouse).withColumn(
        "halfway", floor(col("overs") / 2)
    )
    overs = aggregate_overs(warehouse.read(DELIVERY_CLEAN)).filter(
        col("innings_no") == 1
    )

    def sum_first_half(col_name: str) -> Column:
        return sum_or_zero(when(col("over_no") <= col("halfway"), col(col_name)))

    return (
        lookup_join(overs, hint_shuffle_hash(matches), [MATCH_KEY])
        .groupBy(MATCH_KEY, "event_date", "overs", "halfway")
        .agg(
            sum_first_half("over_runs").alias("halfway_score"),
            sum_first_half("over_wickets").alias("wickets"),
            sum_or_zero("over_runs").alias("final_score"),
            bool_or(col("over_no") == col("halfway")).alias("got_there"),
        )
        .filter("got_there")
        .withColumn("overs_left", greatest(col("overs") - col("halfway"), lit(1)))
    )


def score_innings(warehouse: Warehouse, features_df: DataFrame) -> DataFrame:
    """Predict innings totals with the saved model, defaulting to twice the halfway score if it is untrained."""
    remaining_runs = coalesce(
        SECOND_HALF_MODEL.prediction(warehouse) * col("overs_left"),
        col("halfway_score"),
    )
    forecast = F.round(
        col("halfway_score") + greatest(remaining_runs, lit(0.0)), DECIMALS
    )
    return features_df.select(
        MATCH_KEY, "halfway_score", "final_score", forecast.alias("forecast")
    )


def innings_total_forecast(
    spark: SparkSession, folder: str, train_before: datetime.date = TRAIN_BEFORE
) -> DataFrame:
    """Train and save the model that forecasts first-innings totals at halfway, then score the later matches."""
    warehouse = open_warehouse(spark, folder)
    features_df = materialize(build_halfway_features(warehouse), "halfway")
    second_half_rate = (col("final_score") - col("halfway_score")) / col("overs_left")
    SECOND_HALF_MODEL.fit(
        warehouse,
        features_df.filter(col("event_date") < train_before),
        second_half_rate,
    )
    return score_innings(
        warehouse, features_df.filter(col("event_date") >= train_before)
    )


def _read_limited_overs_matches(warehouse: Warehouse) -> DataFrame:
    return (
        get_first_documents(
            warehouse.read(MATCH_CLEAN), "event_date", "overs", "winner"
        )
        .filter(col("event_date").isNotNull() & col("overs").rlike(r"^[0-9]+\z"))
        .select(
            MATCH_KEY,
            "event_date",
            col("overs").cast("double").alias("overs"),
            "winner",
        )
    )
