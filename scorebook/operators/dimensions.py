"""Extract members and assign surrogate keys for the six dimension tables."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    dayname,
    dayofmonth,
    dayofweek,
    dayofyear,
    explode,
    lit,
    month,
    quarter,
    sequence,
    year,
)

from scorebook.functions.calendar import date_to_key
from scorebook.functions.cricket import NOT_AVAILABLE
from scorebook.functions.json_values import NULL_TOKENS
from scorebook.operators.flatten import explode_officials
from scorebook.operators.joins import lookup_join, select_renamed
from scorebook.operators.ordered import add_row_numbers
from scorebook.schemas import VENUE_DIM, TableSpec

SUNDAY, SATURDAY = 1, 7


def teams(headers: DataFrame) -> DataFrame:
    return _distinct_members(
        headers.select(explode(array("first_team", "second_team")).alias("team_name"))
    )


def venues(headers: DataFrame) -> DataFrame:
    """Return distinct venues by name and city, replacing a null city with ``NOT_AVAILABLE``."""
    city = coalesce("city", lit(NOT_AVAILABLE))
    return _distinct_members(
        headers.select(col("venue").alias("venue_name"), city.alias("city"))
    )


def get_enriched_venues(venue_dim: DataFrame) -> DataFrame:
    """Return venues that have at least one manually entered attribute."""
    key_columns = (*VENUE_DIM.key, *VENUE_DIM.natural_key)
    return venue_dim.dropna(
        how="all",
        subset=[name for name in VENUE_DIM.columns if name not in key_columns],
    )


def match_types(headers: DataFrame) -> DataFrame:
    return _distinct_members(headers.select("match_type"))


def match_referees(headers: DataFrame) -> DataFrame:
    return _distinct_members(select_renamed(headers, referee_name="match_referee"))


def extract_officials(
    raw: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return the distinct names of all referees and umpires, which share the referee dimension."""
    return _distinct_members(
        select_renamed(
            explode_officials(raw, null_tokens), referee_name="official_name"
        )
    )


def extract_players(squads: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Return distinct players by team and name, skipping teams missing from ``team_dim``."""
    players = select_renamed(
        squads, team_name="country", player_name="player_name"
    ).distinct()
    return lookup_join(players, team_dim, ["team_name"]).select(
        "team_id", "player_name"
    )


def get_date_range(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the ``first`` and ``last`` date in ``column``."""
    return df.agg(F.min(column).alias("first"), F.max(column).alias("last"))


def build_date_dimension(
    date_range: DataFrame, base_date: datetime.date | None = None
) -> DataFrame:
    """Build one row per day of a range returned by :func:`get_date_range`.

    Keys number the days from 1, starting at ``base_date``, which defaults to the start of the range.
    """
    days = date_range.filter("first <= last").select(
        "first", explode(sequence("first", "last")).alias("full_dt")
    )
    date_key = (
        date_to_key("full_dt", base_date)
        if base_date
        else datediff("full_dt", "first").cast("bigint") + 1
    )
    return days.select(
        date_key.alias("date_id"),
        "full_dt",
        dayofmonth("full_dt").alias("day"),
        month("full_dt").alias("month"),
        year("full_dt").alias("year"),
        quarter("full_dt").alias("quarter"),
        dayofweek("full_dt").alias("dayofweek"),
        dayofmonth("full_dt").alias("dayofmonth"),
        dayofyear("full_dt").alias("dayofyear"),
        dayname("full_dt").alias("dayofweekname"),
        dayofweek("full_dt").isin(SUNDAY, SATURDAY).alias("isweekend"),
    )


def get_new_members(
    members: DataFrame, existing_dim: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the ``members`` missing from the dimension, with new surrogate keys.

    Keys are assigned in natural key order, starting after the current maximum.
    """
    (surrogate_key,) = spec.key
    max_key = existing_dim.agg(F.max(surrogate_key)).first()[0] or 0
    new_members = lookup_join(
        members, existing_dim.select(*spec.natural_key), spec.natural_key, "left_anti"
    )
    return add_row_numbers(new_members, spec.natural_key, surrogate_key, after=max_key)


def sync_members(
    members: DataFrame, existing_dim: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return a dimension containing exactly ``members``. Existing members keep their row and surrogate key."""
    retained_members = lookup_join(existing_dim, members, spec.natural_key, "left_semi")
    return retained_members.unionByName(
        get_new_members(members, existing_dim, spec), allowMissingColumns=True
    )


def with_existing_keys(
    members: DataFrame, existing_dim: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add each member's surrogate key from ``existing_dim`` as ``old_id``, or null for new members."""
    return lookup_join(
        members,
        existing_dim.select(*spec.natural_key, col(*spec.key).alias("old_id")),
        spec.natural_key,
        "left",
    )


def _distinct_members(members: DataFrame) -> DataFrame:
    return members.dropna().distinct()
