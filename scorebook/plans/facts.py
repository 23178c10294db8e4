"""Full rebuilds, incremental loads and backfills for the match and delivery fact tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from scorebook.operators import dimensions, facts
from scorebook.operators.joins import lookup_join, select_renamed
from scorebook.operators.repeats import deduplicate_first_document_rows
from scorebook.operators.versions import get_first_documents
from scorebook.plans.dimensions import add_header_members, add_members
from scorebook.quality.constraints import find_width_violations
from scorebook.schemas import (
    ALL_MATCHES,
    DELIVERIES_BY_SQUAD,
    DELIVERY_CLEAN,
    DELIVERY_COUNTS,
    DELIVERY_FACT,
    DELIVERY_TALLIES,
    LINEAGE,
    MATCH_KEY,
    MATCH_CLEAN,
    MATCH_FACT,
    MATCH_TYPE_DIM,
    PLAYER_CLEAN,
    PLAYER_DIM,
    REFEREE_DIM,
    SIDE_COLUMN_DIGITS,
    TEAM_DIM,
    TOO_WIDE_MEASURES,
    VENUE_DIM,
)
from scorebook.session import run_in_parallel
from scorebook.sources.scratch import materialize
from scorebook.sources.table import Version
from scorebook.sources.warehouse import RAW_AND_CLEAN_LAYERS, Warehouse, open_warehouse

log = logging.getLogger(__name__)


def read_match_dimensions(warehouse: Warehouse) -> facts.MatchDimensions:
    """Read the current dimensions referenced by the match fact."""
    return facts.MatchDimensions(
        day_one=warehouse.day_one(),
        referees=warehouse.read(REFEREE_DIM),
        teams=warehouse.read(TEAM_DIM),
        match_types=warehouse.read(MATCH_TYPE_DIM),
        venues=warehouse.read(VENUE_DIM),
    )


def delivery_tallies(warehouse: Warehouse) -> DataFrame:
    """Update the team totals from new batches of clean deliveries and return the totals for all batches."""
    deliveries_table = warehouse.table(DELIVERY_CLEAN)
    totals_table = warehouse.table(DELIVERY_TALLIES)
    document_key = [MATCH_KEY, *LINEAGE]

    def aggregate_new_batches(version: Version, after: int) -> DataFrame:
        new_totals = facts.aggregate_team_totals(deliveries_table.read(version, after))
        if after < version.first or not totals_table.exists():
            return new_totals
        # A document that spans batches may have duplicates across them, so re-aggregate all of its rows.
        new_totals = materialize(new_totals, "tallies")
        overlapping_keys = lookup_join(
            totals_table.read().select(*document_key),
            new_totals.select(*document_key),
            document_key,
            "left_semi",
        )
        if overlapping_keys.isEmpty():
            return new_totals
        affected_deliveries = lookup_join(
            deliveries_table.read(version), overlapping_keys, document_key, "left_semi"
        )
        return new_totals.unionByName(facts.aggregate_team_totals(affected_deliveries))

    return totals_table.summarize(deliveries_table, aggregate_new_batches)


def recount_deliveries(warehouse: Warehouse) -> DataFrame:
    """Recompute the team totals from all clean deliveries, overwrite the table and return its rows."""
    deliveries_table = warehouse.table(DELIVERY_CLEAN)
    version = deliveries_table.version()
    team_totals = facts.aggregate_team_totals(deliveries_table.read(version))
    return warehouse.table(DELIVERY_TALLIES).replace(
        team_totals, {DELIVERY_CLEAN.name: version.last}
    )


def delivery_counts(warehouse: Warehouse) -> DataFrame:
    """Update the per-match row counts from new delivery fact batches and return the counts for all batches."""
    fact_table = warehouse.table(DELIVERY_FACT)
    return warehouse.table(DELIVERY_COUNTS).summarize(
        fact_table,
        lambda *batch_range: facts.count_rows_per_match(fact_table.read(*batch_range)),
    )


def match_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Add missing dimension members, rebuild the match fact and return it denormalized.

    Measures that exceed their declared precision are kept and reported in the ``too_wide_measures`` mart.
    """
    warehouse = open_warehouse(spark, folder, RAW_AND_CLEAN_LAYERS)
    headers = warehouse.read(MATCH_CLEAN)
    team_totals, _ = run_in_parallel(
        spark,
        lambda: recount_deliveries(warehouse),
        lambda: add_header_members(warehouse, headers),
    )
    match_dims = read_match_dimensions(warehouse)
    summaries = facts.build_match_summaries(
        get_first_documents(headers, *facts.HEADER_COLUMNS), team_totals
    )
    fact_df = warehouse.table(MATCH_FACT).replace(
        facts.build_match_fact(summaries, match_dims)
    )
    violations = warehouse.table(TOO_WIDE_MEASURES).replace(
        find_width_violations(fact_df, MATCH_FACT.key, MATCH_FACT.max_digits)
    )
    if violation_count := violations.count():
        log.warning(
            "%d measures of the match fact are wider than declared", violation_count
        )
    return facts.denormalize_match_fact(fact_df, match_dims).select(
        "match_id",
        "event_date",
        "referee_name",
        "team_a",
        "team_b",
        "match_type",
        "venue_name",
        "city",
        "total_overs",
        "balls_per_over",
        *SIDE_COLUMN_DIGITS,
        "toss_winner",
        "toss_decision",
        "match_result",
        "winner",
    )


def delivery_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Add missing teams and players, rebuild the delivery fact and return it denormalized."""
    warehouse = open_warehouse(spark, folder, RAW_AND_CLEAN_LAYERS)

    def add_teams_and_players() -> DataFrame:
        add_members(warehouse, TEAM_DIM, dimensions.teams(warehouse.read(MATCH_CLEAN)))
        add_members(
            warehouse,
            PLAYER_DIM,
            dimensions.extract_players(
                warehouse.read(PLAYER_CLEAN), warehouse.read(TEAM_DIM)
            ),
        )
        return materialize(
            lookup_join(
                warehouse.read(PLAYER_DIM), warehouse.read(TEAM_DIM), ["team_id"]
            ),
            "squads",
        )

    deliveries = warehouse.read(DELIVERY_CLEAN)
    players, deduplicated_df = run_in_parallel(
        spark,
        add_teams_and_players,
        lambda: deduplicate_first_document_rows(deliveries),
    )
    fact_df = materialize(
        facts.build_delivery_fact(
            deduplicated_df, warehouse.read(TEAM_DIM), players, chosen_from=deliveries
        ),
        "named",
    )
    warehouse.table(DELIVERY_FACT).replace(fact_df)
    return fact_df.select(
        "match_id",
        "team_name",
        "bowler",
        "bowler_team",
        "batter",
        "batter_team",
        "non_striker",
        "non_striker_team",
        "over_no",
        "runs",
        "extra_runs",
        "extra_type",
        "player_out",
        "player_out_kind",
    )


def match_fact_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Append new matches whose keys resolve against the existing dimensions; return the appended rows."""
    warehouse = open_warehouse(spark, folder)
    matches = get_first_documents(warehouse.read(MATCH_CLEAN), *facts.HEADER_COLUMNS)

    def build_new_rows(existing_df: DataFrame) -> DataFrame:
        summaries = facts.build_match_summaries(
            facts.exclude_loaded_matches(matches, existing_df),
            delivery_tallies(warehouse),
        )
        return facts.build_match_fact(summaries, read_match_dimensions(warehouse))

    return warehouse.table(MATCH_FACT).extend(build_new_rows)


def delivery_fact_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Append and return deliveries for matches not yet in the delivery fact, using existing dimension keys."""
    warehouse = open_warehouse(spark, folder)
    fact_table = warehouse.table(DELIVERY_FACT)
    read_version = fact_table.version()
    loaded_matches = delivery_counts(warehouse)
    deliveries = facts.prefilter_new_deliveries(
        warehouse.read(DELIVERY_CLEAN), loaded_matches
    )
    teams = warehouse.read(TEAM_DIM)
    players = warehouse.read(PLAYER_DIM)
    fact_df = facts.build_delivery_fact(
        deduplicate_first_document_rows(deliveries),
        teams,
        players,
        chosen_from=deliveries,
        loaded=loaded_matches,
    )
    return fact_table.append(fact_df, seen=read_version)


def match_fact_referee_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill placeholder referee keys; return every match that had one, whether or not it was updated."""
    warehouse = open_warehouse(spark, folder)
    fact_table = warehouse.table(MATCH_FACT)
    corrections = materialize(
        facts.get_referee_corrections(
            fact_table.read(), warehouse.read(MATCH_CLEAN), warehouse.read(REFEREE_DIM)
        ),
        "referee-corrections",
    )
    updates = select_renamed(
        corrections.filter("updated"), match_id="match_id", true_id="referee_id"
    )

    def apply_updates(existing_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(existing_df, updates, ["match_id"], "left")
        return joined_df.withColumn("referee_id", coalesce("true_id", "referee_id"))

    if not updates.isEmpty():
        fact_table.rewrite(apply_updates)
    return corrections


def match_fact_all_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Write dimension keys for all numbered matches, including tied and incomplete ones; unresolved keys are -1."""
    warehouse = open_warehouse(spark, folder)
    fact_df = facts.resolve_all_match_keys(
        warehouse.read(MATCH_CLEAN), read_match_dimensions(warehouse)
    )
    return warehouse.table(ALL_MATCHES).replace(fact_df)


def delivery_fact_by_squad(spark: SparkSession, folder: str) -> DataFrame:
    """Write each delivery once, looking up players by team and name; unresolved keys are -1."""
    warehouse = open_warehouse(spark, folder)
    fact_df = facts.build_delivery_fact_by_squad(
        *(
            warehouse.read(spec)
            for spec in (DELIVERY_CLEAN, MATCH_CLEAN, TEAM_DIM, PLAYER_DIM)
        )
    )
    return warehouse.table(DELIVERIES_BY_SQUAD).replace(fact_df)
