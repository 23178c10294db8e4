"""Scores and scorecards built from the clean deliveries table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    inline,
    lit,
    struct,
    when,
)

from scorebook.functions.cricket import (
    BALLS_PER_OVER,
    NO_BALLS,
    WIDES,
    count_boundaries,
    is_ball_faced,
    zero_if_null,
    safe_ratio,
    sum_or_zero,
)
from scorebook.functions.json_values import nullify_tokens, parse_with_schema
from scorebook.operators.balls import (
    BALL_KEY,
    INNINGS_KEY,
    OVER_KEY,
    get_balls_and_wickets,
    is_ball,
    aggregate_overs,
)
from scorebook.operators.facts import build_match_summaries, aggregate_team_totals
from scorebook.operators.versions import (
    get_first_document_deliveries,
    get_first_document_rows,
    get_first_documents,
)
from scorebook.schemas import (
    BALL_BY_BALL,
    DELIVERY_CLEAN,
    MATCH_KEY,
    MATCH_CLEAN,
    SIDE_COLUMN_DIGITS,
)
from scorebook.sources.warehouse import open_warehouse

NOT_OUT = "not out"


def batter_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Sum runs per match, team and batter without deduplicating delivery rows."""
    group_keys = (MATCH_KEY, "team_name", "batter")
    return (
        _read_deliveries(spark, folder)
        .groupBy(*group_keys)
        .agg(F.sum("runs").alias("total_runs"))
        .orderBy(*group_keys)
    )


def team_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum runs and extras per match and team without deduplicating. The total is null if there are no extras."""
    group_keys = (MATCH_KEY, "team_name")
    total_runs = F.sum("runs") + F.sum("extra_runs")
    return (
        _read_deliveries(spark, folder)
        .groupBy(*group_keys)
        .agg(total_runs.alias("total_runs"))
        .orderBy(*group_keys)
    )


def match_innings_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute match fact measures for all matches with deliveries, including ties and others the fact table excludes."""
    warehouse = open_warehouse(spark, folder)
    matches = get_first_documents(
        warehouse.read(MATCH_CLEAN), "first_team", "second_team", "match_result"
    )
    totals = build_match_summaries(
        matches, aggregate_team_totals(warehouse.read(DELIVERY_CLEAN))
    )
    return totals.select(
        MATCH_KEY, "first_team", "second_team", "match_result", *SIDE_COLUMN_DIGITS
    )


def ball_by_ball(spark: SparkSession, folder: str) -> DataFrame:
    """Write exactly one row per ball, numbered within its innings, with a column for each type of extra."""
    warehouse = open_warehouse(spark, folder)
    innings_window = Window.partitionBy(*INNINGS_KEY).orderBy("over_no", "delivery_no")
    ball_window = innings_window.rangeBetween(Window.currentRow, Window.currentRow)
    balls = (
        get_balls_and_wickets(warehouse.read(DELIVERY_CLEAN))
        .withColumns(
            {
                "ball_no": dense_rank().over(innings_window),
                "wickets": count("dismissed").over(ball_window),
            }
        )
        .filter(is_ball())
    )
    return warehouse.table(BALL_BY_BALL).replace(balls)


def match_score_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's exact score, fours and sixes per match, counting each ball once."""
    return (
        get_balls_and_wickets(_read_deliveries(spark, folder), "team_name")
        .groupBy(MATCH_KEY, "team_name")
        .agg(
            count_if(is_ball()).alias("balls"),
            count_if("is_legal").alias("legal_balls"),
            sum_or_zero("runs").alias("batter_runs"),
            sum_or_zero("extras").alias("extra_runs"),
            (sum_or_zero("runs") + sum_or_zero("extras")).alias("total_score"),
            *count_boundaries(),
            count("dismissed").alias("wickets"),
        )
    )


def batting_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs, balls faced, boundaries and dismissal type per innings for every batter and non-striker."""
    ball_position = struct("over_no", "delivery_no")

    def build_role_struct(
        role: str, position: Column, dismissal_kind: Column
    ) -> Column:
        return struct(
            lit(role).alias("role"),
            col(role).alias("player_name"),
            position.alias("at"),
            dismissal_kind.alias("kind"),
        )

    # Unpivot the three player columns so that all roles are handled in a single scan.
    player_roles = array(
        build_role_struct("batter", ball_position, lit(None)),
        build_role_struct("non_striker", lit(None), lit(None)),
        build_role_struct("player_out", ball_position, col("player_out_kind")),
    )
    is_batter = col("role") == "batter"
    ball_stats = (
        get_first_document_deliveries(_read_deliveries(spark, folder))
        .select(*INNINGS_KEY, "runs", "extra_type", inline(player_roles))
        .dropna(subset="player_name")
        .groupBy(
            *INNINGS_KEY, "player_name", "role", "at.over_no", "at.delivery_no", "kind"
        )
        .agg(
            F.max(when(is_batter, col("runs"))).alias("runs"),
            bool_and(is_batter & is_ball_faced()).alias("faced"),
        )
    )
    last_dismissal = F.max(
        when(col("kind").isNotNull(), struct("over_no", "delivery_no", "kind"))
    )
    return (
        ball_stats.groupBy(*INNINGS_KEY, "player_name")
        .agg(
            sum_or_zero("runs").alias("runs"),
            count_if("faced").alias("balls_faced"),
            *count_boundaries(),
            coalesce(last_dismissal["kind"], lit(NOT_OUT)).alias("how_out"),
            bool_or(col("role") != "player_out").alias("came_in"),
        )
        .filter("came_in")
        .drop("came_in")
    )


def bowling_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return legal balls, maidens, runs conceded and wickets per innings and bowler."""
    over_stats = (
        get_balls_and_wickets(_read_deliveries(spark, folder), "bowler")
        .groupBy(*OVER_KEY, "bowler")
        .agg(
            count_if("is_legal").alias("legal_balls"),
            F.sum(zero_if_null("runs") + col(WIDES) + col(NO_BALLS)).alias("conceded"),
            count_if("is_bowler_wicket").alias("wickets"),
        )
    )
    return over_stats.groupBy(*INNINGS_KEY, "bowler").agg(
        F.sum("legal_balls").alias("legal_balls"),
        count_if((col("legal_balls") >= BALLS_PER_OVER) & (col("conceded") == 0)).alias(
            "maidens"
        ),
        F.sum("conceded").alias("runs_conceded"),
        F.sum("wickets").alias("wickets"),
    )


def innings_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative score, wickets and run rate after each over of each innings."""
    return aggregate_overs(_read_deliveries(spark, folder)).select(
        *OVER_KEY,
        "over_runs",
        "over_wickets",
        "score",
        "wickets",
        "legal_balls",
        safe_ratio("score", "legal_balls", per=BALLS_PER_OVER).alias("run_rate"),
    )


def partnerships(spark: SparkSession, folder: str) -> DataFrame:
    """Return the batting partnerships in each innings, with the team score at the end of each."""
    innings_window = Window.partitionBy(*INNINGS_KEY).orderBy("over_no", "delivery_no")
    prior_wickets = count_if("has_wicket").over(innings_window) - col(
        "has_wicket"
    ).cast("int")
    partnership_stats = (
        get_balls_and_wickets(_read_deliveries(spark, folder))
        .filter(is_ball())
        .withColumn("stand_no", (prior_wickets + 1).cast("int"))
        .groupBy(*INNINGS_KEY, "stand_no")
        .agg(
            F.min("least_batter").alias("player_a"),
            F.max("greatest_batter").alias("player_b"),
            count("*").alias("balls"),
            sum_or_zero("total").alias("runs"),
            (~bool_or("has_wicket")).alias("unbroken"),
        )
    )
    end_score = F.sum("runs").over(Window.partitionBy(*INNINGS_KEY).orderBy("stand_no"))
    return partnership_stats.select(
        *INNINGS_KEY,
        "stand_no",
        "player_a",
        "player_b",
        "balls",
        "runs",
        end_score.alias("end_score"),
        "unbroken",
    )


def fielding_record(spark: SparkSession, folder: str) -> DataFrame:
    """Count catches, stumpings and run-outs per fielder, including substitutes."""
    warehouse = open_warehouse(spark, folder)
    fielders = parse_with_schema("player_out_fielders", "array<struct<name:string>>")
    fielder_dismissals = (
        get_first_document_rows(warehouse.read(DELIVERY_CLEAN))
        .dropna(subset="player_out_fielders")
        .select(
            *BALL_KEY,
            "player_out",
            "player_out_kind",
            explode(fielders).alias("listed"),
        )
        .withColumn(
            "fielder", nullify_tokens(col("listed.name"), warehouse.null_tokens)
        )
        .drop("listed")
        .dropna(subset="fielder")
        .distinct()
    )
    dismissal_kinds = {
        "catches": "caught",
        "stumpings": "stumped",
        "run_outs": "run out",
    }
    return fielder_dismissals.groupBy("fielder").agg(
        *(
            count_if(col("player_out_kind") == kind).alias(name)
            for name, kind in dismissal_kinds.items()
        ),
        count("*").alias("dismissals"),
    )


def _read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return open_warehouse(spark, folder).read(DELIVERY_CLEAN)
