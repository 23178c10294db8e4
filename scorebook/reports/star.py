"""Dashboard queries over the match and delivery fact tables.

Aggregate reports reduce the delivery fact to a few rows per match before any join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, expr, year

from scorebook.functions.calendar import key_to_date
from scorebook.functions.cricket import (
    NONE_PLACEHOLDER,
    is_boundary,
    safe_ratio,
    runs_with_extras,
)
from scorebook.operators.facts import PLAYER_ROLES
from scorebook.operators.joins import lookup_join, select_renamed
from scorebook.schemas import (
    DASHBOARD_EXTRACT,
    DELIVERY_FACT,
    MATCH_FACT,
    MATCH_TYPE_DIM,
    PLAYER_DIM,
    TEAM_DIM,
    VENUE_DIM,
)
from scorebook.sources.scratch import materialize
from scorebook.sources.warehouse import Warehouse, open_warehouse


def get_matches_with_dates(warehouse: Warehouse) -> DataFrame:
    """Return the match fact with ``event_date`` and ``match_year`` added."""
    event_date = key_to_date("date_id", warehouse.day_one())
    return warehouse.read(MATCH_FACT).withColumns(
        {"event_date": event_date, "match_year": year(event_date)}
    )


def with_year_and_format(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``match_year`` and ``match_type``, dropping rows with no corresponding match fact or match type."""
    matches = lookup_join(
        get_matches_with_dates(warehouse),
        warehouse.read(MATCH_TYPE_DIM),
        ["match_type_id"],
    )
    return lookup_join(
        df, matches.select("match_id", "match_year", "match_type"), ["match_id"]
    )


def venue_sixes(spark: SparkSession, folder: str) -> DataFrame:
    """Grounds ranked by the sixes hit there. Grounds of one name count together."""
    warehouse = open_warehouse(spark, folder)
    sixes = (
        warehouse.read(DELIVERY_FACT)
        .filter(col("runs") == 6)
        .groupBy("match_id")
        .count()
    )
    sixes_with_venue = lookup_join(
        sixes, warehouse.read(MATCH_FACT).select("match_id", "venue_id"), ["match_id"]
    )
    return (
        lookup_join(
            sixes_with_venue,
            warehouse.read(VENUE_DIM).select("venue_id", "venue_name"),
            ["venue_id"],
        )
        .groupBy("venue_name")
        .agg(F.sum("count").alias("total_sixes"))
        .orderBy(desc("total_sixes"), "venue_name")
    )


def over_run_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate runs, extras, boundaries and wickets by match format and over number."""
    warehouse = open_warehouse(spark, folder)
    metrics = {
        "total_runs": F.sum(runs_with_extras()),
        "extra_runs": F.sum("extra_runs"),
        "boundaries": count_if(is_boundary()),
        "wickets": count_if(col("player_out") != NONE_PLACEHOLDER),
    }
    overs = (
        warehouse.read(DELIVERY_FACT)
        .groupBy("match_id", "team_id", "over_no")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return (
        with_year_and_format(overs, warehouse)
        .groupBy("match_type", "over_no")
        .agg(
            count("*").alias("overs_bowled"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .withColumn("runs_per_over", safe_ratio("total_runs", "overs_bowled"))
    )


def dismissal_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count dismissals by year, format and kind, with all subtotals. Null marks a rolled-up dimension."""
    warehouse = open_warehouse(spark, folder)
    dismissal_counts = (
        warehouse.read(DELIVERY_FACT)
        .filter(col("player_out_kind") != NONE_PLACEHOLDER)
        .groupBy("match_id", "player_out_kind")
        .count()
    )
    return (
        with_year_and_format(dismissal_counts, warehouse)
        .cube("match_year", "match_type", "player_out_kind")
        .agg(
            F.sum("count").alias("dismissals"),
            count_distinct("match_id").alias("matches"),
        )
    )


def dashboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write a denormalized extract with exactly one row per delivery fact row and keys resolved to names."""
    warehouse = open_warehouse(spark, folder)
    teams = warehouse.read(TEAM_DIM)
    players = warehouse.read(PLAYER_DIM)

    matches = lookup_join(
        get_matches_with_dates(warehouse),
        warehouse.read(MATCH_TYPE_DIM),
        ["match_type_id"],
        "left",
    )
    matches = lookup_join(
        matches,
        warehouse.read(VENUE_DIM).select("venue_id", "venue_name", "city"),
        ["venue_id"],
        "left",
    )
    for join_key, name_column in {
        "team_a_id": "team_a",
        "team_b_id": "team_b",
        "winner_team_id": "winner",
    }.items():
        matches = lookup_join(
            matches,
            select_renamed(teams, **{join_key: "team_id", name_column: "team_name"}),
            [join_key],
            "left",
        )
    match_columns = (
        "match_id",
        "event_date",
        "match_type",
        "venue_name",
        "city",
        "winner",
    )
    matches = materialize(
        matches.select(*match_columns, "team_a_id", "team_a", "team_b_id", "team_b"),
        "matches",
    )

    extract = lookup_join(warehouse.read(DELIVERY_FACT), matches, ["match_id"], "left")
    extract = lookup_join(
        extract,
        select_renamed(teams, team_id="team_id", batting_team="team_name"),
        ["team_id"],
        "left",
    )
    for role in PLAYER_ROLES:
        join_key = f"{role}_id"
        extract = lookup_join(
            extract,
            select_renamed(players, **{join_key: "player_id", role: "player_name"}),
            [join_key],
            "left",
        )
    fielding_team = expr(
        "case team_id when team_a_id then team_b when team_b_id then team_a end"
    )
    return warehouse.table(DASHBOARD_EXTRACT).replace(
        extract.withColumn("fielding_team", fielding_team)
    )
