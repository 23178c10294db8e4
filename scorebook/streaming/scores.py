"""Compute live scores per document from the clean match header and delivery streams.

Either stream can lag the other indefinitely, so a stream-stream join would need unbounded state
for the delivery rows. Instead, each stream is reduced on arrival to a few partial aggregates per
document, and these are joined for the documents affected by each micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from scorebook.functions.cricket import runs_with_extras, sum_or_zero
from scorebook.operators.joins import lookup_join, union_all
from scorebook.operators.repeats import find_duplicate_candidates, deduplicate_rows
from scorebook.schemas import (
    DELIVERY_CLEAN,
    LINEAGE,
    LINEAGE_COLUMNS,
    MART_LAYER,
    MATCH_KEY,
    MATCH_CLEAN,
    TableSpec,
    columns_of_type,
)
from scorebook.sources.scratch import materialize
from scorebook.sources.warehouse import Warehouse, open_warehouse
from scorebook.streaming.live_table import LiveTable
from scorebook.streaming.running import await_all

DOCUMENT = (MATCH_KEY, *LINEAGE)
TEAMS = ("first_team", "second_team")

# Partial aggregates per document: one row for each team that has batted, plus a header row
# with a null ``team_name``.
SCORE_PARTS = TableSpec(
    "score_parts",
    MART_LAYER,
    {MATCH_KEY: "bigint"}
    | LINEAGE_COLUMNS
    | columns_of_type("string", *TEAMS, "team_name")
    | columns_of_type("bigint", "runs", "row_count"),
    key=(*DOCUMENT, *TEAMS, "team_name"),
)

MATCH_SCORES = TableSpec(
    "match_scores",
    MART_LAYER,
    {MATCH_KEY: "bigint"}
    | LINEAGE_COLUMNS
    | columns_of_type("string", *TEAMS)
    | columns_of_type("bigint", "first_team_runs", "second_team_runs", "delivery_rows"),
    key=LINEAGE,
)


def start_match_scores(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts both teams' run totals per document, ignoring duplicate rows.

    ``every`` is the trigger interval; if omitted, the query runs once.
    """
    parts_table = LiveTable(warehouse, SCORE_PARTS)
    scores_table = LiveTable(warehouse, MATCH_SCORES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_parts = _parts(batch_df)
        if batch_id > 0:
            new_parts = materialize(new_parts, "parts")
            existing_parts = parts_table.read(new_parts.select(*DOCUMENT))
            new_parts = _with_earlier_rows(
                new_parts, existing_parts, warehouse.read(DELIVERY_CLEAN)
            )
        affected_documents = (
            parts_table.upsert(new_parts, batch_id).select(*DOCUMENT).distinct()
        )
        scores_table.upsert(_scores(parts_table.read(affected_documents)), batch_id)

    headers = warehouse.table(MATCH_CLEAN).stream().select(*DOCUMENT, *TEAMS)
    combined_stream = union_all([warehouse.table(DELIVERY_CLEAN).stream(), headers])
    return scores_table.feed(
        combined_stream, process_batch, [MATCH_CLEAN, DELIVERY_CLEAN], every
    )


def stream_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Run the query once and return the live score of every document with both a header and deliveries."""
    warehouse = open_warehouse(spark, folder)
    await_all([start_match_scores(warehouse)])
    return LiveTable(warehouse, MATCH_SCORES).read()


def _parts(df: DataFrame) -> DataFrame:
    grouped = deduplicate_rows(df, find_duplicate_candidates(df)).groupBy(
        *SCORE_PARTS.key
    )
    return grouped.agg(
        F.sum(runs_with_extras()).alias("runs"), count("*").alias("row_count")
    )


def _with_earlier_rows(
    new_parts: DataFrame, existing_parts: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Recompute a team's partial aggregate from the clean table if its rows span micro-batches.

    New rows may duplicate ones already counted. The consumers publish all of a document's rows
    together, so only rows from other writers trigger a recompute.
    """
    join_keys = (*DOCUMENT, "team_name")
    overlapping_keys = materialize(
        lookup_join(
            existing_parts.select(*join_keys),
            new_parts.select(*join_keys),
            join_keys,
            "left_semi",
        ),
        "continued",
    )
    if overlapping_keys.isEmpty():
        return new_parts
    affected_deliveries = lookup_join(
        deliveries, overlapping_keys, join_keys, "left_semi"
    ).withColumns(dict.fromkeys(TEAMS, lit(None)))
    return lookup_join(new_parts, overlapping_keys, join_keys, "left_anti").unionByName(
        _parts(affected_deliveries)
    )


def _scores(parts: DataFrame) -> DataFrame:
    headers = parts.filter(col("team_name").isNull()).select(*DOCUMENT, *TEAMS)
    team_totals = parts.filter(col("team_name").isNotNull()).drop(*TEAMS)
    run_aggs = [
        sum_or_zero(when(col("team_name") == col(team_col), col("runs"))).alias(
            f"{team_col}_runs"
        )
        for team_col in TEAMS
    ]
    grouped_by_header = lookup_join(team_totals, headers, DOCUMENT).groupBy(
        *headers.columns
    )
    return grouped_by_header.agg(*run_aggs, F.sum("row_count").alias("delivery_rows"))
