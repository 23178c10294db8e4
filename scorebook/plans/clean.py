"""Full rebuilds of the clean tables from the raw table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from scorebook.functions.cricket import sum_or_zero
from scorebook.operators.flatten import delivery_rows, match_headers, squad_entries
from scorebook.quality.clean import match_key_violations
from scorebook.schemas import (
    DELIVERY_CLEAN,
    MATCH_KEY,
    MATCH_CLEAN,
    MATCH_KEY_VIOLATIONS,
    PLAYER_CLEAN,
    RAW,
    TableSpec,
)
from scorebook.sources.warehouse import Warehouse, open_warehouse

log = logging.getLogger(__name__)

# Maps each clean table to the transformation that derives it from raw rows.
TRANSFORMS = {
    MATCH_CLEAN: match_headers,
    PLAYER_CLEAN: squad_entries,
    DELIVERY_CLEAN: delivery_rows,
}

# Progress key that tells a clean table's consumer the last raw batch included in a rebuild.
REBUILT_THROUGH = "rebuilt_through"


def rebuild_clean(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Rebuild one clean table, quarantining rows that violate its not-null constraints."""
    raw_table = warehouse.table(RAW)
    version = raw_table.version()
    df = TRANSFORMS[spec](raw_table.read(version), warehouse.null_tokens)
    return warehouse.table(spec).replace(df, {REBUILT_THROUGH: version.last})


def match_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the match headers, one per raw row, and report duplicate and null match numbers."""
    warehouse = open_warehouse(spark, folder)
    headers = rebuild_clean(warehouse, MATCH_CLEAN)
    violations = warehouse.table(MATCH_KEY_VIOLATIONS).replace(
        match_key_violations(headers)
    )
    n_duplicate_keys, n_null_keys = violations.agg(
        count(MATCH_KEY), sum_or_zero(when(col(MATCH_KEY).isNull(), col("row_count")))
    ).first()
    if n_duplicate_keys or n_null_keys:
        log.warning(
            "%d match numbers are repeated and %d headers have none",
            n_duplicate_keys,
            n_null_keys,
        )
    return headers


def player_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the squad entries: one row per player, team and raw row."""
    return rebuild_clean(open_warehouse(spark, folder), PLAYER_CLEAN)


def delivery_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the deliveries: one row per ball, extra type and wicket in each raw row."""
    return rebuild_clean(open_warehouse(spark, folder), DELIVERY_CLEAN)
