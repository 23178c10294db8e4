"""End-to-end pipeline from landing files through the raw and clean tables to dimensions and facts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from scorebook.operators.dimensions import get_enriched_venues
from scorebook.operators.facts import denormalize_match_fact
from scorebook.operators.joins import lookup_join, union_all
from scorebook.plans.facts import delivery_counts, read_match_dimensions
from scorebook.plans.star import StarUpdate, update_star
from scorebook.quality.constraints import constraint_report
from scorebook.schemas import (
    CONSTRAINT_REPORT,
    CORE_TABLES,
    MATCH_CLEAN,
    MATCH_FACT,
    PLAYER_CLEAN,
    RAW,
    VENUE_DIM,
)
from scorebook.sources.formats import FileFormat
from scorebook.sources.landing import Landing, open_landing
from scorebook.sources.warehouse import (
    Warehouse,
    create_warehouse,
    find_active_warehouse,
    create_next_generation,
)
from scorebook.streaming.consumers import process_backlog
from scorebook.streaming.ingest import poll_landings

log = logging.getLogger(__name__)


def run_pipeline(
    warehouse: Warehouse, landings: Sequence[Landing]
) -> StarUpdate | None:
    """Run one scheduled load, processing new files in ``landings`` through to both fact tables.

    Each stage tracks its own progress and resumes from there after an interruption.
    A run with no new data writes nothing.
    """
    poll_landings(warehouse, landings)
    raw = warehouse.table(RAW)
    initial_version = raw.version()
    process_backlog(warehouse)
    if raw.version() != initial_version:
        # A streaming loader committed concurrently. Deliveries must not reach the star schema before their squads.
        process_backlog(warehouse, [MATCH_CLEAN, PLAYER_CLEAN])
    return update_star(warehouse)


def incremental_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    file_format: FileFormat | None = None,
) -> DataFrame:
    """Load new files from the landing area ``source`` into the warehouse ``target``; return the match overview."""
    warehouse = create_warehouse(spark, target, file_format=file_format)
    run_pipeline(warehouse, [open_landing(spark, source)])
    return get_match_overview(warehouse)


def full_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    file_format: FileFormat | None = None,
) -> DataFrame:
    """Rebuild the warehouse ``target`` from all files in the landing area ``source``; return the match overview.

    All tables are rebuilt alongside the live ones and swapped in atomically once the constraint check
    results have been written to the ``constraint_report`` mart. Only manually enriched venues, whose
    attributes are not in any source file, and the file format, unless overridden, are carried over.
    Later incremental runs continue from the rebuilt warehouse.
    """
    previous_warehouse = find_active_warehouse(spark, target)
    warehouse = create_next_generation(
        spark,
        target,
        file_format=file_format
        or (previous_warehouse and previous_warehouse.file_format),
    )
    if previous_warehouse:
        warehouse.table(VENUE_DIM).append(
            get_enriched_venues(previous_warehouse.read(VENUE_DIM))
        )
    run_pipeline(warehouse, [open_landing(spark, source)])
    report = warehouse.table(CONSTRAINT_REPORT).replace(constraint_report(warehouse))
    for failed_check in report.filter(col("violations") > 0).collect():
        log.warning(
            "%(table_name)s: %(violations)d rows break the %(rule)s rule on %(column_name)s",
            failed_check.asDict(),
        )
    return get_match_overview(warehouse.go_live())


def get_match_overview(warehouse: Warehouse, *extra_columns: str) -> DataFrame:
    """Return the denormalized match fact with each match's row count in the delivery fact."""
    matches = denormalize_match_fact(
        warehouse.table(MATCH_FACT).read(numbered=True),
        read_match_dimensions(warehouse),
    )
    return lookup_join(
        matches, delivery_counts(warehouse), ["match_id"], "left"
    ).select(
        "match_id",
        "event_date",
        "match_type",
        "venue_name",
        "city",
        "referee_name",
        "team_a",
        "team_b",
        "winner",
        col("total_score_by_team_a").alias("score_a"),
        col("total_score_by_team_b").alias("score_b"),
        col("wicket_lost_by_team_a").alias("wickets_a"),
        col("wicket_lost_by_team_b").alias("wickets_b"),
        coalesce("delivery_rows", lit(0)).alias("delivery_rows"),
        *extra_columns,
    )


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each raw, clean, dimension and fact table."""
    return union_all(
        [
            warehouse.read(spec).select(
                lit(spec.name).alias("table_name"), count("*").alias("row_count")
            )
            for spec in CORE_TABLES
        ]
    )
