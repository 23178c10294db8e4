"""Shared cricket scoring rules, as column expressions over delivery rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide

BALLS_PER_OVER = 6

WIDES, NO_BALLS = "wides", "noballs"
EXTRA_TYPES = (WIDES, NO_BALLS, "byes", "legbyes", "penalty")

# Dismissal types credited to the bowler.
BOWLER_WICKET_TYPES = (
    "caught",
    "bowled",
    "lbw",
    "stumped",
    "caught and bowled",
    "hit wicket",
)

# Placeholders for an unknown winner, stage or city, and for "no extra" or "no wicket" in the delivery fact table.
NOT_AVAILABLE = "NA"
NONE_PLACEHOLDER = "None"


def zero_if_null(value: Column | str) -> Column:
    """Cast the value to bigint, replacing null with 0."""
    return coalesce(value, lit(0)).cast("bigint")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def safe_ratio(numerator: str, denominator: str, per: int = 1) -> Column:
    """Return the ratio scaled by ``per``, or null if the denominator is 0."""
    return try_divide(col(numerator).cast("double") * per, col(denominator))


def is_extra(*extra_types: str) -> Column:
    return coalesce(col("extra_type").isin(*extra_types), lit(False))


def is_illegal_delivery() -> Column:
    """Return true for wides and no-balls, which don't count towards the over."""
    return is_extra(WIDES, NO_BALLS)


def is_ball_faced() -> Column:
    """Return true for every delivery except wides, which don't count as balls faced."""
    return ~is_extra(WIDES)


def is_boundary() -> Column:
    return col("runs").isin(4, 6)


def count_boundaries() -> list[Column]:
    """Return aggregate expressions for the ``fours`` and ``sixes`` counts."""
    return [
        count_if(col("runs") == 4).alias("fours"),
        count_if(col("runs") == 6).alias("sixes"),
    ]


def is_bowler_wicket() -> Column:
    return col("player_out_kind").isin(*BOWLER_WICKET_TYPES)


def runs_with_extras() -> Column:
    return zero_if_null("runs") + zero_if_null("extra_runs")
