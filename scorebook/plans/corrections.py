"""Apply corrected documents to matches already loaded into the two fact tables.

Only applicable corrections are flattened. The fact tables and the revisions table are replaced atomically,
so an interrupted run never leaves a match partially corrected. This rewrites the fact tables, so corrections
are best applied in bulk.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, struct

from scorebook.functions.cricket import runs_with_extras
from scorebook.operators import dimensions, facts, flatten
from scorebook.operators.joins import lookup_join, select_renamed
from scorebook.operators.versions import LOAD_ORDER
from scorebook.plans.dimensions import add_header_members, add_members
from scorebook.plans.facts import delivery_counts, read_match_dimensions
from scorebook.schemas import (
    CORRECTIONS,
    DELIVERY_CLEAN,
    DELIVERY_FACT,
    LINEAGE,
    MATCH_KEY,
    MATCH_FACT,
    PLAYER_CLEAN,
    PLAYER_DIM,
    RAW,
    REVISIONS,
    TEAM_DIM,
    TableSpec,
)
from scorebook.session import run_in_parallel
from scorebook.sources.scratch import materialize
from scorebook.sources.warehouse import Warehouse, open_warehouse

# Default revision for a loaded match with no entry in the revisions table.
FIRST_REVISION = 1

DOCUMENT_TABLES = {spec.name: spec for spec in (CORRECTIONS, RAW)}


def star_correction(
    spark: SparkSession, folder: str, documents: str = CORRECTIONS.name
) -> DataFrame:
    """Replace each loaded match that has a higher-revision document, and return a summary of all loaded matches.

    ``documents`` is the name of the source table: ``corrections`` or ``raw``.
    """
    warehouse = open_warehouse(spark, folder)
    loaded_revisions = materialize(get_loaded_revisions(warehouse), "loaded")
    applied_revisions = apply_corrections(
        warehouse, warehouse.read(DOCUMENT_TABLES[documents]), loaded_revisions
    )
    deliveries_by_match = warehouse.read(DELIVERY_FACT).groupBy("match_id")
    matches = loaded_revisions
    for lookup_df in (
        select_renamed(applied_revisions, match_id="match_id", applied="revision"),
        facts.denormalize_match_fact(
            warehouse.read(MATCH_FACT), read_match_dimensions(warehouse)
        ),
        deliveries_by_match.agg(
            count("*").alias("delivery_rows"),
            F.sum(runs_with_extras()).alias("delivery_runs"),
        ),
    ):
        matches = lookup_join(matches, lookup_df, ["match_id"], "left")
    return matches.fillna(0, ["delivery_rows", "delivery_runs"]).select(
        "match_id",
        coalesce("applied", "revision").alias("revision"),
        isnotnull("applied").alias("corrected"),
        isnotnull("date_id").alias("in_match_fact"),
        "team_a",
        "team_b",
        "winner",
        "venue_name",
        "referee_name",
        col("total_score_by_team_a").alias("score_a"),
        col("total_score_by_team_b").alias("score_b"),
        "delivery_rows",
        "delivery_runs",
    )


def get_loaded_revisions(warehouse: Warehouse) -> DataFrame:
    """Return the ``revision`` of every ``match_id`` in either fact table."""
    match_ids = (
        warehouse.read(MATCH_FACT)
        .select("match_id")
        .union(delivery_counts(warehouse).select("match_id"))
    )
    revisions = lookup_join(
        match_ids.distinct(), warehouse.read(REVISIONS), ["match_id"], "left"
    )
    return revisions.fillna(FIRST_REVISION, ["revision"])


def apply_corrections(
    warehouse: Warehouse, documents: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Apply each ``loaded`` match's latest raw document if its revision is higher; return the applied revisions."""
    expected_versions = warehouse.versions(MATCH_FACT, DELIVERY_FACT, REVISIONS)
    latest_revisions = (
        flatten.with_parsed_info(documents)
        .groupBy(col(MATCH_KEY).alias("match_id"))
        .agg(
            F.max(struct(flatten.revision().alias("revision"), *LOAD_ORDER)).alias(
                "current"
            )
        )
        .select("match_id", "current.*")
    )
    stored_revisions = select_renamed(
        loaded, match_id="match_id", stored_revision="revision"
    )
    updates = materialize(
        lookup_join(
            latest_revisions,
            stored_revisions,
            ["match_id"],
            "left_semi",
            "revision > stored_revision",
        ),
        "applied",
    )
    revisions = updates.select(*REVISIONS.columns)
    if not updates.isEmpty():
        selected_documents = materialize(
            lookup_join(
                documents, updates.select(*LINEAGE), LINEAGE, "left_semi"
            ).distinct(),
            "chosen",
        )
        replacements = {}
        for spec, corrected_rows in (
            _prepare_fact_rows(warehouse, selected_documents) | {REVISIONS: revisions}
        ).items():
            unchanged_rows = lookup_join(
                warehouse.read(spec),
                updates.select("match_id"),
                ["match_id"],
                "left_anti",
            )
            replacements[spec] = unchanged_rows.unionByName(
                corrected_rows.select(*spec.columns)
            )
        warehouse.replace_together(replacements, expected_versions)
        delivery_counts(warehouse)
    return revisions


def _prepare_fact_rows(
    warehouse: Warehouse, documents: DataFrame
) -> dict[TableSpec, DataFrame]:
    """Add new dimension members from ``documents`` (one per match) and return the rows for each fact table."""
    headers, deliveries = run_in_parallel(
        warehouse.spark,
        lambda: materialize(
            flatten.match_headers(documents, warehouse.null_tokens), "headers"
        ),
        lambda: materialize(
            flatten.delivery_rows(documents, warehouse.null_tokens).distinct(),
            "deliveries",
        ),
    )
    deliveries = deliveries.dropna(subset=list(DELIVERY_CLEAN.not_null))
    squads = flatten.squad_entries(documents, warehouse.null_tokens).dropna(
        subset=list(PLAYER_CLEAN.not_null)
    )
    add_header_members(warehouse, headers)
    teams = warehouse.read(TEAM_DIM)
    add_members(warehouse, PLAYER_DIM, dimensions.extract_players(squads, teams))
    summaries = facts.build_match_summaries(
        headers, facts.aggregate_team_totals(deliveries)
    )
    return {
        MATCH_FACT: facts.build_match_fact(summaries, read_match_dimensions(warehouse)),
        DELIVERY_FACT: facts.build_delivery_fact(
            deliveries, teams, warehouse.read(PLAYER_DIM)
        ),
    }
