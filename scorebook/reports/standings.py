"""Tournament points tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    inline,
    lit,
    nullif,
    pmod,
    struct,
    try_divide,
    try_multiply,
    when,
)

from scorebook.functions.cricket import BALLS_PER_OVER, sum_or_zero
from scorebook.operators.balls import deduplicate_balls
from scorebook.operators.flatten import RESULT_DECLARED, RESULT_LABELS
from scorebook.operators.joins import hint_shuffle_hash, lookup_join
from scorebook.operators.ordered import running_sums
from scorebook.operators.versions import get_first_documents, filter_by_documents
from scorebook.schemas import DELIVERY_CLEAN, LINEAGE, MATCH_KEY, MATCH_CLEAN
from scorebook.sources.scratch import materialize
from scorebook.sources.warehouse import open_warehouse

LEAGUE = ("event_name", "season")
SIDES = ("first_team", "second_team")
ALL_OUT = 10


def league_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points table for each tournament and season, with net run rate and position.

    A win earns two points and an undecided match earns one. Run rates use the first two innings of matches that
    were won or tied. A team that was all out is treated as having faced its full quota of overs.
    """
    warehouse = open_warehouse(spark, folder)
    headers = get_first_documents(
        warehouse.read(MATCH_CLEAN), *LEAGUE, *SIDES, "winner", "match_result", "overs"
    )
    matches = materialize(
        headers.dropna(subset=list(LEAGUE)).filter("first_team != second_team"),
        "matches",
    )
    match_scores = lookup_join(
        matches,
        _get_team_scores(warehouse.read(DELIVERY_CLEAN), matches),
        [MATCH_KEY],
        "left",
    )

    def build_team_struct(team: str, opponent: str) -> Column:
        return struct(
            col(team).alias("team_name"),
            col("winner").eqNullSafe(col(team)).alias("has_won"),
            col("winner").eqNullSafe(col(opponent)).alias("has_lost"),
            *(
                col(f"{team}_{metric}").alias(f"{metric}_for")
                for metric in ("runs", "balls")
            ),
            *(
                col(f"{opponent}_{metric}").alias(f"{metric}_against")
                for metric in ("runs", "balls")
            ),
        )

    win_count = count_if("has_won")
    undecided_count = count_if(~col("has_won") & ~col("has_lost"))
    standings = (
        match_scores.select(
            *LEAGUE,
            inline(
                array(build_team_struct(*SIDES), build_team_struct(*reversed(SIDES)))
            ),
        )
        .groupBy(*LEAGUE, "team_name")
        .agg(
            win_count.alias("won"),
            count_if("has_lost").alias("lost"),
            undecided_count.alias("undecided"),
            (2 * win_count + undecided_count).alias("points"),
            *(
                sum_or_zero(name).alias(name)
                for name in ("runs_for", "balls_for", "runs_against", "balls_against")
            ),
        )
    )
    net_run_rate = BALLS_PER_OVER * (
        try_divide("runs_for", "balls_for")
        - try_divide("runs_against", "balls_against")
    )
    sort_key = struct(
        (-col("points")).alias("behind"),
        net_run_rate.isNull().alias("unrated"),
        _run_rate_deficit().alias("deficit"),
    )
    with_sort_key = standings.withColumns(
        {"net_run_rate": net_run_rate, "standing": sort_key}
    )
    ranked = running_sums(
        with_sort_key, LEAGUE, ["standing", "team_name"], position=lit(1)
    )
    return ranked.select(
        *standings.columns, "net_run_rate", col("position").cast("int")
    )


def _get_team_scores(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return both teams' runs and balls faced (the full quota if all out) for matches that count toward run rate."""
    eligible_matches = matches.filter(
        col("match_result").isin(RESULT_DECLARED, RESULT_LABELS["tie"])
    )
    documents = hint_shuffle_hash(
        eligible_matches.select(MATCH_KEY, *LINEAGE, *SIDES, "overs")
    )
    eligible_deliveries = filter_by_documents(
        deliveries.filter("innings_no in (1, 2)"), documents
    )
    ball_quota = try_multiply(col("overs").try_cast("bigint"), lit(BALLS_PER_OVER))
    balls = when(
        (count("dismissed") >= ALL_OUT) & (ball_quota > 0), ball_quota
    ).otherwise(count_if("is_legal"))
    innings = deduplicate_balls(
        eligible_deliveries, "team_name", *SIDES, "overs"
    ).groupBy(MATCH_KEY, "team_name", *SIDES, "overs")
    return (
        innings.agg(
            (sum_or_zero("runs") + sum_or_zero("extras")).alias("runs"),
            balls.alias("balls"),
        )
        .groupBy(MATCH_KEY)
        .agg(
            *(
                F.sum(when(col("team_name") == col(side), col(metric))).alias(
                    f"{side}_{metric}"
                )
                for side in SIDES
                for metric in ("runs", "balls")
            )
        )
    )


def _run_rate_deficit() -> Column:
    """Return runs conceded per ball minus runs scored per ball as a high-precision sort key.

    Long division produces an array holding the integer part and 36 decimal places. Floating-point
    rounding could make equal rates differ or different rates tie.
    """

    def to_decimal(value: Column) -> Column:
        return value.cast("decimal(38,0)")

    numerator = to_decimal(col("runs_against")) * col("balls_for") - to_decimal(
        col("runs_for")
    ) * col("balls_against")
    divisor = nullif(to_decimal(col("balls_for")) * col("balls_against"), lit(0))
    quotient_parts = []
    for _ in range(3):
        remainder = pmod(numerator, divisor)
        quotient_parts.append(call_function("div", numerator - remainder, divisor))
        numerator = to_decimal(remainder) * 10**18
    return array(*quotient_parts)
