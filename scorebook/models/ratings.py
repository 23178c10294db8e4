"""Team and player ratings adjusted for opponent strength."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, least, lit, log, when

from scorebook.functions.cricket import is_ball_faced
from scorebook.operators.equilibrium import Equations, solve
from scorebook.operators.joins import lookup_join, select_renamed, union_all
from scorebook.operators.versions import get_first_per_key
from scorebook.reports.teams import get_team_appearances
from scorebook.schemas import DELIVERY_FACT
from scorebook.sources.scratch import materialize
from scorebook.sources.warehouse import open_warehouse

# Convergence tolerance: absolute error in log strength for teams, relative error for player ratings.
TOLERANCE = 0.004

ELO_START, ELO_SCALE = 1500.0, 400.0
# A rating changes by at most 32 points per match and 800 points per year.
ELO_K, ELO_YEARLY_K = 32.0, 800.0

# Shrinkage prior: every player is rated as if they had this many additional balls at the overall mean.
PRIOR_BALLS = 50


def team_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Fit Bradley-Terry strengths, where team i beats team j with probability s_i / (s_i + s_j).

    Each team also gets one win and one loss against a dummy team of strength 1, which fixes the
    scale and keeps the strengths of unbeaten teams finite.
    """
    log_odds = col("own") - col("theirs")
    # Each result is weighted by the probability of its opposite; wins and losses balance at convergence (Newman, 2023).
    weighted_wins = col("surprising_wins") + _logistic(-col("own"))
    weighted_losses = col("surprising_losses") + _logistic(col("own"))
    equations = Equations(
        sums={
            "matches": F.sum("matches"),
            "wins": F.sum("wins"),
            "surprising_wins": F.sum(col("wins") * _logistic(-log_odds)),
            "surprising_losses": F.sum(
                (col("matches") - col("wins")) * _logistic(log_odds)
            ),
        },
        step=log(weighted_wins / weighted_losses),
        weight=weighted_wins + weighted_losses,
        error=F.abs(weighted_wins - weighted_losses)
        / (2 * _logistic(col("own")) * _logistic(-col("own"))),
        tolerance=TOLERANCE,
    )
    solution = solve(
        _aggregate_head_to_head(spark, folder), ["team_id"], ["opponent_id"], equations
    )
    return solution.select("team_id", "matches", "wins", exp("own").alias("strength"))


def team_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's Elo rating at the end of every calendar year in which it played.

    All matches in a year use the start-of-year ratings, so each year needs only one join and aggregation step.
    """
    results = materialize(
        _aggregate_head_to_head(spark, folder, "match_year").sortWithinPartitions(
            "match_year"
        ),
        "results",
    )
    years = sorted(
        row.match_year for row in results.select("match_year").distinct().collect()
    )
    ratings = results.limit(0).select(
        "team_id", "match_year", "matches", "wins", lit(ELO_START).alias("rating")
    )
    history = [ratings]
    for year in years:
        new_ratings = _compute_yearly_elo(
            results.filter(col("match_year") == year), ratings
        )
        combined_ratings = new_ratings.unionByName(ratings).withColumn(
            "age", -col("match_year")
        )
        ratings = materialize(
            get_first_per_key(combined_ratings, ["team_id"], ["age"]).drop("age"),
            "ratings",
        )
        history.append(ratings.filter(col("match_year") == year))
    return union_all(history)


def batter_bowler_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate runs per ball against an average opponent, jointly for all batters and bowlers.

    Runs per ball are modelled as the overall mean plus a batter effect and a bowler effect, fitted
    by least squares with a ridge penalty that shrinks players with few balls towards the mean.
    """
    balls_faced = (
        open_warehouse(spark, folder)
        .read(DELIVERY_FACT)
        .filter(col("runs").isNotNull() & is_ball_faced())
    )
    mean = balls_faced.agg(avg("runs")).first()[0] or 0.0
    unpivot_expr = "stack(2, true, batter_id, bowler_id, false, bowler_id, batter_id) as (bats, player_id, opponent_id)"
    edges = (
        balls_faced.groupBy("batter_id", "bowler_id")
        .agg(count("*").alias("balls"), F.sum("runs").alias("runs"))
        .selectExpr(unpivot_expr, "balls", "runs")
        .withColumn("opponent_bats", ~col("bats"))
    )
    weight = col("balls") + PRIOR_BALLS
    residual = col("unexplained") - weight * col("own")
    equations = Equations(
        sums={
            "balls": F.sum("balls"),
            "unexplained": F.sum(col("runs") - col("balls") * (col("theirs") + mean)),
        },
        step=residual / weight,
        weight=weight,
        error=F.abs(residual) / PRIOR_BALLS,
        # Approximate the lowest rating as half the mean, so the relative tolerance also holds for low ratings.
        tolerance=max(TOLERANCE * abs(mean) / 2, 1e-9),
        sums_use_own=False,
    )
    solution = solve(
        edges, ["bats", "player_id"], ["opponent_bats", "opponent_id"], equations
    )
    role = when(col("bats"), "batter").otherwise("bowler")
    return solution.select(
        role.alias("role"),
        "player_id",
        "balls",
        (col("own") + mean).alias("expected_runs"),
    )


def _aggregate_head_to_head(spark: SparkSession, folder: str, *by: str) -> DataFrame:
    """Count matches and wins per team and opponent, including only matches that one of the two won."""
    results = get_team_appearances(open_warehouse(spark, folder)).filter(
        col("won") | col("lost")
    )
    return results.groupBy(*by, "team_id", "opponent_id").agg(
        count("*").alias("matches"), count_if("won").alias("wins")
    )


def _compute_yearly_elo(results: DataFrame, ratings: DataFrame) -> DataFrame:
    joined = lookup_join(
        results,
        select_renamed(ratings, team_id="team_id", own="rating"),
        ["team_id"],
        "left",
    )
    joined = lookup_join(
        joined,
        select_renamed(ratings, opponent_id="team_id", theirs="rating"),
        ["opponent_id"],
        "left",
    )
    expected_score = 1 / (
        1 + F.pow(lit(10.0), (col("theirs") - col("own")) / ELO_SCALE)
    )
    k_factor = least(lit(ELO_K), ELO_YEARLY_K / F.sum("matches"))
    return (
        joined.fillna(ELO_START, ["own", "theirs"])
        .groupBy("team_id", "match_year")
        .agg(
            F.sum("matches").alias("matches"),
            F.sum("wins").alias("wins"),
            (
                F.max("own")
                + k_factor * F.sum(col("wins") - col("matches") * expected_score)
            ).alias("rating"),
        )
    )


def _logistic(value: Column) -> Column:
    return 1 / (1 + exp(-value))
