"""Load reconciliation reports: per-layer summaries and document lineage in the clean tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, least, lit

from scorebook.functions.cricket import sum_or_zero
from scorebook.operators.joins import union_all
from scorebook.schemas import CLEAN_TABLES, LINEAGE, MATCH_KEY, MATCH_CLEAN, RAW
from scorebook.sources.warehouse import Warehouse, open_warehouse

COUNTS = ("header_rows", "player_rows", "delivery_rows")


def count_rows_per_document(warehouse: Warehouse) -> DataFrame:
    """Return the match number and per-table row counts for each document found in any clean table."""
    tagged_rows = union_all(
        [
            warehouse.read(spec).select(*LINEAGE, MATCH_KEY, lit(1).alias(name))
            for spec, name in zip(CLEAN_TABLES, COUNTS)
        ]
    )
    return tagged_rows.groupBy(*LINEAGE).agg(
        F.min(MATCH_KEY).alias(MATCH_KEY), *(count(name).alias(name) for name in COUNTS)
    )


def clean_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's row counts, flagging it as complete if it appears in every clean table."""
    return count_rows_per_document(open_warehouse(spark, folder)).withColumn(
        "is_complete", least(*COUNTS) > 0
    )


def layer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each raw and clean table: row, document and content hash counts, plus arrival and match date ranges."""
    warehouse = open_warehouse(spark, folder)
    summaries = []
    for spec in (RAW, *CLEAN_TABLES):
        event_date = (
            col("event_date") if spec is MATCH_CLEAN else lit(None).cast("date")
        )
        documents = (
            warehouse.read(spec)
            .groupBy(*LINEAGE)
            .agg(
                count("*").alias("row_count"),
                F.min(event_date).alias("first_day"),
                F.max(event_date).alias("last_day"),
            )
        )
        summaries.append(
            documents.select(
                lit(spec.plain_name).alias("table_name"),
                sum_or_zero("row_count").alias("row_count"),
                count("*").alias("documents"),
                count_distinct("stg_file_hashkey").alias("contents"),
                F.min("stg_modified_ts").alias("first_arrival"),
                F.max("stg_modified_ts").alias("last_arrival"),
                F.min("first_day").alias("first_event_date"),
                F.max("last_day").alias("last_event_date"),
            )
        )
    return union_all(summaries)
