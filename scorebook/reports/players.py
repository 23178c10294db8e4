"""Player career, matchup and form reports from the delivery fact table. Rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    struct,
    try_element_at,
    when,
)

from scorebook.functions.cricket import (
    BALLS_PER_OVER,
    count_boundaries,
    is_boundary,
    is_illegal_delivery,
    is_bowler_wicket,
    is_ball_faced,
    zero_if_null,
    safe_ratio,
    sum_or_zero,
)
from scorebook.operators.joins import lookup_join, select_renamed
from scorebook.operators.ordered import running_sums, add_rolling_aggregates
from scorebook.reports.star import with_year_and_format
from scorebook.schemas import DELIVERY_FACT, MATCH_FACT, PLAYER_DIM
from scorebook.sources.warehouse import Warehouse, open_warehouse

# Retiring hurt does not count as a dismissal.
RETIRED_HURT = "retired hurt"

FORM_MATCHES = 5
LEADERS = 10


def get_batter_scores(warehouse: Warehouse) -> DataFrame:
    """Return total runs per batter and match."""
    return (
        warehouse.read(DELIVERY_FACT)
        .groupBy("match_id", "batter_id")
        .agg(sum_or_zero("runs").alias("runs"))
    )


def batting_career(spark: SparkSession, folder: str) -> DataFrame:
    """Return career batting statistics for every player who appears as a batter or non-striker."""
    warehouse = open_warehouse(spark, folder)
    is_on_strike = col("player_id") == col("batter_id")
    player_deliveries = warehouse.read(DELIVERY_FACT).withColumn(
        "player_id", explode(array_distinct(array("batter_id", "non_striker_id")))
    )
    # player_out holds a name rather than an ID, so keep it as a grouping key until player names are joined.
    partial_stats = (
        player_deliveries.withColumn("runs", when(is_on_strike, col("runs")))
        .groupBy("player_id", "match_id", "player_out")
        .agg(
            sum_or_zero("runs").alias("runs"),
            count_if(is_on_strike & is_ball_faced()).alias("balls_faced"),
            *count_boundaries(),
            count_if(col("player_out_kind") != RETIRED_HURT).alias("outs"),
        )
    )
    return (
        lookup_join(partial_stats, warehouse.read(PLAYER_DIM), ["player_id"])
        .groupBy("player_id", "player_name")
        .agg(
            count_distinct("match_id").alias("matches"),
            *(
                F.sum(name).alias(name)
                for name in ("runs", "balls_faced", "fours", "sixes")
            ),
            sum_or_zero(
                when(col("player_out") == col("player_name"), col("outs"))
            ).alias("dismissals"),
        )
        .withColumns(
            {
                "batting_average": safe_ratio("runs", "dismissals"),
                "strike_rate": safe_ratio("runs", "balls_faced", per=100),
            }
        )
    )


def bowling_career(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bowler's career statistics and best match (most wickets, then fewest runs conceded)."""
    warehouse = open_warehouse(spark, folder)
    runs_conceded = zero_if_null("runs") + zero_if_null(
        when(is_illegal_delivery(), col("extra_runs"))
    )
    match_stats = (
        warehouse.read(DELIVERY_FACT)
        .groupBy("bowler_id", "match_id")
        .agg(
            count_if(~is_illegal_delivery()).alias("legal_balls"),
            F.sum(runs_conceded).alias("runs_conceded"),
            count_if(is_bowler_wicket()).alias("wickets"),
        )
    )
    measure_columns = ("legal_balls", "runs_conceded", "wickets")
    career_stats = match_stats.groupBy("bowler_id").agg(
        count("*").alias("matches"),
        *(F.sum(name).alias(name) for name in measure_columns),
        F.min(struct(-col("wickets"), "runs_conceded", "match_id", "wickets")).alias(
            "best"
        ),
    )
    player_names = select_renamed(
        warehouse.read(PLAYER_DIM), bowler_id="player_id", player_name="player_name"
    )
    return lookup_join(career_stats, player_names, ["bowler_id"], "left").select(
        "bowler_id",
        "player_name",
        "matches",
        *measure_columns,
        safe_ratio("runs_conceded", "legal_balls", per=BALLS_PER_OVER).alias("economy"),
        col("best.match_id").alias("best_match_id"),
        col("best.wickets").alias("best_wickets"),
        col("best.runs_conceded").alias("best_runs"),
    )


def batter_bowler_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batter's statistics against every bowler they have faced."""
    return (
        open_warehouse(spark, folder)
        .read(DELIVERY_FACT)
        .groupBy("batter_id", "bowler_id")
        .agg(
            count_distinct("match_id").alias("matches"),
            count_if(is_ball_faced()).alias("balls"),
            sum_or_zero("runs").alias("runs"),
            count_if(is_boundary()).alias("boundaries"),
            count_if(is_bowler_wicket()).alias("wickets"),
        )
        .withColumn("strike_rate", safe_ratio("runs", "balls", per=100))
    )


def top_scorers_by_year(
    spark: SparkSession, folder: str, places: int = LEADERS
) -> DataFrame:
    """Return the top run scorers per year and format, breaking ties by lowest batter ID."""
    warehouse = open_warehouse(spark, folder)
    yearly_totals = (
        with_year_and_format(get_batter_scores(warehouse), warehouse)
        .groupBy("match_year", "match_type", "batter_id")
        .agg(F.sum("runs").alias("runs"), count("*").alias("matches"))
    )
    # Filtering on the rank lets Spark keep only each task's top N rows before the window shuffle.
    rank = row_number().over(
        Window.partitionBy("match_year", "match_type").orderBy(
            desc("runs"), "batter_id"
        )
    )
    top_scorers = yearly_totals.withColumn("place", rank).filter(col("place") <= places)
    player_names = select_renamed(
        warehouse.read(PLAYER_DIM), batter_id="player_id", player_name="player_name"
    )
    return lookup_join(top_scorers, player_names, ["batter_id"], "left").select(
        "match_year",
        "match_type",
        "place",
        "batter_id",
        "player_name",
        "runs",
        "matches",
    )


def batter_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batter's runs per match, with a five-match rolling average and a running career total."""
    warehouse = open_warehouse(spark, folder)
    scores = lookup_join(
        get_batter_scores(warehouse),
        warehouse.read(MATCH_FACT).select("match_id", "date_id"),
        ["match_id"],
    )
    running_totals = running_sums(
        scores,
        ["batter_id"],
        ["date_id", "match_id"],
        match_no=lit(1),
        career_runs=col("runs"),
    )
    rolling_aggregates = {"form_average": avg("runs"), "days": collect_list("date_id")}
    return add_rolling_aggregates(
        running_totals, ["batter_id"], "match_no", FORM_MATCHES - 1, rolling_aggregates
    ).select(
        "batter_id",
        "match_id",
        "date_id",
        col("match_no").cast("int"),
        "runs",
        "career_runs",
        "form_average",
        (col("date_id") - try_element_at("days", lit(-2))).alias("days_since_previous"),
    )
