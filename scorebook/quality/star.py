"""Data quality checks for the fact tables: numeric overflow, excluded matches and reconciliation."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from scorebook.functions.cricket import zero_if_null, runs_with_extras
from scorebook.operators import dimensions
from scorebook.operators.facts import HEADER_COLUMNS, aggregate_team_totals
from scorebook.operators.joins import lookup_join
from scorebook.operators.versions import get_first_document_rows, get_first_documents
from scorebook.quality.constraints import find_width_violations
from scorebook.schemas import (
    DELIVERY_CLEAN,
    DELIVERY_FACT,
    LINEAGE,
    MATCH_KEY,
    MATCH_CLEAN,
    MATCH_FACT,
    SIDE_MEASURE_DIGITS,
)
from scorebook.sources.scratch import materialize
from scorebook.sources.table import any_null
from scorebook.sources.warehouse import open_warehouse


def check_numeric_width(spark: SparkSession, folder: str) -> DataFrame:
    """Return team totals that exceed the digit limits declared for the match fact table."""
    all_team_totals = materialize(
        aggregate_team_totals(open_warehouse(spark, folder).read(DELIVERY_CLEAN)),
        "tallies",
    )
    total_score = zero_if_null("runs_off_bat") + zero_if_null("extra_runs_scored")
    team_totals = get_first_document_rows(all_team_totals).withColumn(
        "total_score", total_score
    )
    max_digits = {
        name: width
        for name, width in SIDE_MEASURE_DIGITS.items()
        if name in team_totals.columns
    }
    return find_width_violations(team_totals, [MATCH_KEY, "team_name"], max_digits)


def match_fact_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each numbered match excluded from the match fact table, with the first reason and the reason count."""
    warehouse = open_warehouse(spark, folder)
    headers = warehouse.read(MATCH_CLEAN)
    delivery_documents = (
        warehouse.read(DELIVERY_CLEAN)
        .select(MATCH_KEY, *LINEAGE, lit(True).alias("bowled"))
        .distinct()
    )
    matches = lookup_join(
        get_first_documents(headers, *HEADER_COLUMNS),
        delivery_documents,
        [MATCH_KEY, *LINEAGE],
        "left",
    )
    for role in ("toss_winner", "winner"):
        known_teams = dimensions.teams(headers).select(
            col("team_name").alias(role), lit(True).alias(f"known_{role}")
        )
        matches = lookup_join(matches, known_teams, [role], "left")

    exclusion_conditions = {
        "no_deliveries": any_null(["bowled"]),
        "no_date": any_null(["event_date"]),
        "no_referee": any_null(["match_referee"]),
        "no_teams": any_null(["first_team", "second_team"]),
        "no_match_type": any_null(["match_type"]),
        "no_venue": any_null(["venue"]),
        "no_city": any_null(["city"]),
        "no_toss": any_null(["known_toss_winner", "toss_decision"]),
        "no_winner": any_null(["known_winner", "match_result"]),
    }
    return matches.select(
        col(MATCH_KEY).alias("match_id"),
        _first_finding(exclusion_conditions).alias("reason"),
        reduce(
            add, (condition.cast("int") for condition in exclusion_conditions.values())
        ).alias("reason_count"),
    ).filter(col("reason_count") > 0)


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return matches present in only one fact table, or whose row counts or run totals differ between the two."""
    warehouse = open_warehouse(spark, folder)
    match_totals = warehouse.read(MATCH_FACT).select(
        "match_id",
        (
            zero_if_null("bowls_played_by_team_a")
            + zero_if_null("bowls_played_by_team_b")
        ).alias("match_rows"),
        (
            zero_if_null("total_score_by_team_a")
            + zero_if_null("total_score_by_team_b")
        ).alias("match_runs"),
    )
    delivery_totals = (
        warehouse.read(DELIVERY_FACT)
        .groupBy("match_id")
        .agg(
            count("*").alias("delivery_rows"),
            F.sum(runs_with_extras()).alias("delivery_runs"),
        )
    )
    finding = _first_finding(
        {
            "no_match_row": col("match_rows").isNull(),
            "no_delivery_rows": col("delivery_rows").isNull(),
            "rows_differ": col("match_rows") != col("delivery_rows"),
            "runs_differ": col("match_runs") != col("delivery_runs"),
        }
    )
    return (
        match_totals.join(delivery_totals, "match_id", "full")
        .select(
            "match_id",
            finding.alias("finding"),
            "match_rows",
            "delivery_rows",
            "match_runs",
            "delivery_runs",
        )
        .dropna(subset="finding")
    )


def _first_finding(conditions: dict[str, Column]) -> Column:
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )
