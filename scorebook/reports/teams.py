"""Team performance reports built from the match fact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    struct,
)

from scorebook.functions.cricket import safe_ratio, sum_or_zero
from scorebook.operators.joins import lookup_join, select_renamed
from scorebook.operators.ordered import running_sums
from scorebook.reports.star import get_matches_with_dates
from scorebook.schemas import MATCH_FACT, MATCH_TYPE_DIM, TEAM_DIM, VENUE_DIM
from scorebook.sources.warehouse import Warehouse, open_warehouse


def get_team_appearances(warehouse: Warehouse) -> DataFrame:
    """Unpivot each match into one row per team, excluding matches where both teams are the same."""

    def build_team_struct(team: str, opponent: str) -> Column:
        return struct(
            col(f"team_{team}_id").alias("team_id"),
            col(f"team_{opponent}_id").alias("opponent_id"),
            col(f"total_score_by_team_{team}").alias("runs_for"),
            col(f"total_score_by_team_{opponent}").alias("runs_against"),
            (col("winner_team_id") == col(f"team_{team}_id")).alias("won"),
            (col("winner_team_id") == col(f"team_{opponent}_id")).alias("lost"),
        )

    matches = get_matches_with_dates(warehouse).filter(
        col("team_a_id") != col("team_b_id")
    )
    return matches.select(
        "match_id",
        "date_id",
        "match_year",
        inline(array(build_team_struct("a", "b"), build_team_struct("b", "a"))),
    )


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match count, wins and latest result for each pair of teams that have played each other."""
    warehouse = open_warehouse(spark, folder)
    winner = col("winner_team_id")
    pairs = (
        warehouse.read(MATCH_FACT)
        .filter(col("team_a_id") != col("team_b_id"))
        .withColumn("team_1_id", least("team_a_id", "team_b_id"))
        .withColumn("team_2_id", greatest("team_a_id", "team_b_id"))
        .groupBy("team_1_id", "team_2_id")
        .agg(
            count("*").alias("matches"),
            count_if(winner == col("team_1_id")).alias("team_1_wins"),
            count_if(winner == col("team_2_id")).alias("team_2_wins"),
            F.max(struct("date_id", "match_id", winner)).alias("last"),
        )
    )
    for side in ("team_1", "team_2"):
        team_names = select_renamed(
            warehouse.read(TEAM_DIM),
            **{f"{side}_id": "team_id", f"{side}_name": "team_name"},
        )
        pairs = lookup_join(pairs, team_names, [f"{side}_id"], "left")
    return pairs.select(
        "team_1_id",
        "team_2_id",
        "team_1_name",
        "team_2_name",
        "matches",
        "team_1_wins",
        "team_2_wins",
        col("last.match_id").alias("last_match_id"),
        col("last.winner_team_id").alias("last_winner_team_id"),
    )


def team_year_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's results, runs and longest winning streak per calendar year."""
    group_keys = ["team_id", "match_year"]
    # Gaps and islands: wins in the same streak share the same running count of non-wins.
    team_matches = running_sums(
        get_team_appearances(open_warehouse(spark, folder)),
        group_keys,
        ["date_id", "match_id"],
        setbacks=(~col("won")).cast("int"),
    )
    metrics = {
        "matches": count("*"),
        "wins": count_if("won"),
        "losses": count_if("lost"),
        "runs_for": sum_or_zero("runs_for"),
        "runs_against": sum_or_zero("runs_against"),
    }
    streaks = team_matches.groupBy(*group_keys, "setbacks").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return streaks.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in metrics),
        F.max("wins").alias("longest_win_streak"),
    )


def toss_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return the toss winner's win rate by venue, match format and toss decision."""
    warehouse = open_warehouse(spark, folder)
    toss_stats = (
        lookup_join(
            warehouse.read(MATCH_FACT),
            warehouse.read(MATCH_TYPE_DIM),
            ["match_type_id"],
        )
        .groupBy("venue_id", "match_type", "toss_decision")
        .agg(
            count("*").alias("matches"),
            count_if(col("toss_winner_team_id") == col("winner_team_id")).alias(
                "toss_winner_wins"
            ),
            avg(col("total_score_by_team_a") + col("total_score_by_team_b")).alias(
                "average_match_runs"
            ),
        )
    )
    return lookup_join(toss_stats, warehouse.read(VENUE_DIM), ["venue_id"]).select(
        "venue_id",
        "venue_name",
        "city",
        "match_type",
        "toss_decision",
        "matches",
        "toss_winner_wins",
        safe_ratio("toss_winner_wins", "matches").alias("win_share"),
        "average_match_runs",
    )
