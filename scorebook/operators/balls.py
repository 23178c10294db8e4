"""Deduplicate deliveries to one row per ball and one row per dismissal.

The clean deliveries repeat a ball for each of its extras and wickets, and again for every copy of its
document, so all ball counts should use this module. Every aggregate is a min or max, so partial aggregation
collapses duplicates before the shuffle without a separate pass. A deduplicated match is no larger
than its single source document, so ordinary window functions over an innings are safe afterwards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from scorebook.functions.cricket import (
    EXTRA_TYPES,
    is_illegal_delivery,
    is_bowler_wicket,
    is_extra,
    sum_or_zero,
)
from scorebook.operators.versions import get_first_document_deliveries
from scorebook.schemas import MATCH_KEY

INNINGS_KEY = (MATCH_KEY, "innings_no")
OVER_KEY = (*INNINGS_KEY, "over_no")
BALL_KEY = (*OVER_KEY, "delivery_no")

NAME_COLUMNS = ("team_name", "bowler", "batter", "non_striker")
RUN_COLUMNS = ("runs", "extras", "total")


def get_balls_and_wickets(deliveries: DataFrame, *group_cols: str) -> DataFrame:
    """Apply :func:`deduplicate_balls` to the deliveries from each match's first document."""
    return deduplicate_balls(get_first_document_deliveries(deliveries), *group_cols)


def deduplicate_balls(deliveries: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per ball, plus one per ``dismissed`` player. Expects deliveries from one document per match.

    Names and runs are only set on the ball row, so sums don't double count. ``group_cols`` are added
    to the grouping key. Aggregates that the caller doesn't use are pruned from the plan.
    """
    agg_exprs = {
        **{
            name: F.max(name)
            for name in (*NAME_COLUMNS, *RUN_COLUMNS)
            if name not in group_cols
        },
        **{
            kind: coalesce(F.max(when(is_extra(kind), col("extra_runs"))), lit(0))
            for kind in EXTRA_TYPES
        },
        "is_legal": ~bool_or(is_illegal_delivery()),
        "has_wicket": bool_or(col("player_out").isNotNull()),
        "least_batter": F.min(least("batter", "non_striker")),
        "greatest_batter": F.max(greatest("batter", "non_striker")),
    }
    ball_and_wicket = when(
        col("player_out").isNotNull(), array(lit(None), "player_out")
    )
    return (
        deliveries.withColumn("dismissed", explode_outer(ball_and_wicket))
        .groupBy(*BALL_KEY, *group_cols, "dismissed")
        .agg(
            *(when(is_ball(), expr).alias(name) for name, expr in agg_exprs.items()),
            (~is_ball() & bool_or(is_bowler_wicket())).alias("is_bowler_wicket"),
        )
    )


def is_ball() -> Column:
    """Check whether a row from :func:`get_balls_and_wickets` represents a ball rather than a dismissal."""
    return isnull("dismissed")


def aggregate_overs(deliveries: DataFrame) -> DataFrame:
    """Aggregate runs, wickets and legal balls per over, with running totals for the innings."""
    overs = (
        get_balls_and_wickets(deliveries)
        .groupBy(*OVER_KEY)
        .agg(
            sum_or_zero("total").alias("over_runs"),
            count("dismissed").alias("over_wickets"),
            count_if("is_legal").alias("over_balls"),
        )
    )
    innings_window = Window.partitionBy(*INNINGS_KEY).orderBy("over_no")
    running_totals = {
        "score": "over_runs",
        "wickets": "over_wickets",
        "legal_balls": "over_balls",
    }
    return overs.withColumns(
        {
            name: F.sum(source).over(innings_window)
            for name, source in running_totals.items()
        }
    )
