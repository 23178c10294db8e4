"""Full rebuilds and incremental loads of the dimension tables.

Existing members keep their surrogate keys, except in a full rebuild of the team or date dimension: these are
renumbered from 1, and the tables that reference them are re-keyed. Either way the facts stay valid. Full
rebuild jobs do not import the dimension from a folder of plain tables; they start from an empty one.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorebook.operators import dimensions
from scorebook.operators.joins import lookup_join, select_renamed
from scorebook.operators.ordered import add_row_numbers
from scorebook.plans.rekey import DEPENDENTS, rekey_dependent_tables, shift_date_keys
from scorebook.schemas import (
    DATE_DIM,
    MATCH_CLEAN,
    MATCH_TYPE_DIM,
    PLAYER_CLEAN,
    PLAYER_DIM,
    RAW,
    REFEREE_DIM,
    TEAM_DIM,
    VENUE_DIM,
    TableSpec,
)
from scorebook.session import run_in_parallel
from scorebook.sources.warehouse import RAW_AND_CLEAN_LAYERS, Warehouse, open_warehouse


def add_members(warehouse: Warehouse, spec: TableSpec, members: DataFrame) -> DataFrame:
    """Append new members to the dimension and return them with their keys. ``members`` must be distinct."""
    return warehouse.table(spec).extend(
        lambda existing: dimensions.get_new_members(members, existing, spec)
    )


def replace_members(
    warehouse: Warehouse, spec: TableSpec, members: DataFrame
) -> DataFrame:
    """Overwrite the dimension with ``members``, which must be distinct, and return it."""
    return warehouse.table(spec).rewrite(
        lambda existing: dimensions.sync_members(members, existing, spec)
    )


def extend_date_dim(warehouse: Warehouse, headers: DataFrame) -> DataFrame:
    """Extend the date dimension, in either direction and without gaps, to cover the dates in ``headers``."""

    def get_missing_dates(existing: DataFrame) -> DataFrame:
        dates = existing.select("full_dt").union(
            select_renamed(headers, full_dt="event_date")
        )
        date_rows = dimensions.build_date_dimension(
            dimensions.get_date_range(dates, "full_dt"), warehouse.day_one()
        )
        return lookup_join(
            date_rows, existing.select("full_dt"), ["full_dt"], "left_anti"
        )

    return warehouse.table(DATE_DIM).extend(get_missing_dates)


def add_header_members(warehouse: Warehouse, headers: DataFrame) -> None:
    """Add the dates, teams, venues, match types and referees in ``headers`` to their dimensions in parallel."""
    run_in_parallel(
        warehouse.spark,
        lambda: extend_date_dim(warehouse, headers),
        lambda: add_members(warehouse, TEAM_DIM, dimensions.teams(headers)),
        lambda: add_members(warehouse, VENUE_DIM, dimensions.venues(headers)),
        lambda: add_members(warehouse, MATCH_TYPE_DIM, dimensions.match_types(headers)),
        lambda: add_members(warehouse, REFEREE_DIM, dimensions.match_referees(headers)),
    )


def rebuild_teams(warehouse: Warehouse) -> DataFrame:
    """Rebuild the team dimension from the match headers, assigning keys in name order, and return it."""
    expected_versions = warehouse.versions(TEAM_DIM, *DEPENDENTS)
    table = warehouse.table(TEAM_DIM)
    teams = add_row_numbers(
        dimensions.teams(warehouse.read(MATCH_CLEAN)), TEAM_DIM.natural_key, "team_id"
    )
    if (
        not table.exists()
        or table.read().subtract(teams.select(*TEAM_DIM.columns)).isEmpty()
    ):
        return table.replace(teams, seen=expected_versions[TEAM_DIM])
    teams = dimensions.with_existing_keys(teams, table.read(), TEAM_DIM)
    warehouse.replace_together(
        rekey_dependent_tables(warehouse, {TEAM_DIM: teams}), expected_versions
    )
    return table.read()


def date_dim(
    spark: SparkSession,
    folder: str,
    first: datetime.date | None = None,
    last: datetime.date | None = None,
) -> DataFrame:
    """Rebuild the date dimension with one row per day, by default from the first match date to the last."""
    warehouse = open_warehouse(spark, folder, RAW_AND_CLEAN_LAYERS)
    overrides = {
        bound: lit(day) for bound, day in {"first": first, "last": last}.items() if day
    }
    date_range = dimensions.get_date_range(
        warehouse.read(MATCH_CLEAN), "event_date"
    ).withColumns(overrides)
    expected_versions = warehouse.versions(DATE_DIM, *DEPENDENTS)
    date_rows = dimensions.build_date_dimension(date_range)
    old_start_date = warehouse.day_one()
    if old_start_date and (new_start_date := date_range.first()["first"]) not in (
        None,
        old_start_date,
    ):
        warehouse.replace_together(
            {DATE_DIM: date_rows}
            | shift_date_keys(warehouse, old_start_date, new_start_date),
            expected_versions,
        )
        return warehouse.read(DATE_DIM)
    return warehouse.table(DATE_DIM).replace(
        date_rows, seen=expected_versions[DATE_DIM]
    )


def team_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the team dimension from the match headers, assigning keys in name order."""
    return rebuild_teams(open_warehouse(spark, folder, RAW_AND_CLEAN_LAYERS))


def player_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the player dimension with one member per team and name; return the players with their teams."""
    warehouse = open_warehouse(spark, folder, RAW_AND_CLEAN_LAYERS)
    teams = rebuild_teams(warehouse)
    players = replace_members(
        warehouse,
        PLAYER_DIM,
        dimensions.extract_players(warehouse.read(PLAYER_CLEAN), teams),
    )
    return lookup_join(players, teams, ["team_id"]).select(
        "player_id", "team_id", "team_name", "player_name"
    )


def venue_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the venue dimension with one member per venue name and city."""
    warehouse = open_warehouse(spark, folder, RAW_AND_CLEAN_LAYERS)
    venues = replace_members(
        warehouse, VENUE_DIM, dimensions.venues(warehouse.read(MATCH_CLEAN))
    )
    return venues.select(*VENUE_DIM.key, *VENUE_DIM.natural_key)


def match_type_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the match type dimension."""
    warehouse = open_warehouse(spark, folder, RAW_AND_CLEAN_LAYERS)
    return replace_members(
        warehouse, MATCH_TYPE_DIM, dimensions.match_types(warehouse.read(MATCH_CLEAN))
    )


def referee_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the referee dimension from the referees and umpires in the raw documents."""
    warehouse = open_warehouse(spark, folder, RAW_AND_CLEAN_LAYERS)
    return replace_members(
        warehouse,
        REFEREE_DIM,
        dimensions.extract_officials(warehouse.read(RAW), warehouse.null_tokens),
    )


def team_dim_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Append new teams to the dimension and return them."""
    warehouse = open_warehouse(spark, folder)
    return add_members(
        warehouse, TEAM_DIM, dimensions.teams(warehouse.read(MATCH_CLEAN))
    )


def player_dim_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Append new players of existing teams and return them. Other players are deferred until their team is loaded."""
    warehouse = open_warehouse(spark, folder)
    players = dimensions.extract_players(
        warehouse.read(PLAYER_CLEAN), warehouse.read(TEAM_DIM)
    )
    return add_members(warehouse, PLAYER_DIM, players)


def venue_dim_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Append new venues to the dimension and return them. Manually entered data is preserved."""
    warehouse = open_warehouse(spark, folder)
    new_venues = add_members(
        warehouse, VENUE_DIM, dimensions.venues(warehouse.read(MATCH_CLEAN))
    )
    return new_venues.select(*VENUE_DIM.key, *VENUE_DIM.natural_key)


def referee_dim_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Append new officials from the raw documents to the dimension and return them."""
    warehouse = open_warehouse(spark, folder)
    return add_members(
        warehouse,
        REFEREE_DIM,
        dimensions.extract_officials(warehouse.read(RAW), warehouse.null_tokens),
    )
