"""Load a landing area with several file formats to compare which one fits the feed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from scorebook.functions.json_values import parse_verbatim, extract_text
from scorebook.operators.joins import lookup_join, union_all
from scorebook.plans.clean import rebuild_clean
from scorebook.plans.load import load_files
from scorebook.schemas import CLEAN_TABLES, LINEAGE, MATCH_KEY, RAW
from scorebook.session import run_in_parallel
from scorebook.sources.formats import FORMATS, FileFormat
from scorebook.sources.landing import open_landing
from scorebook.sources.warehouse import Warehouse, create_warehouse


def file_format_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    formats: Sequence[FileFormat] = FORMATS,
) -> DataFrame:
    """Load the landing area ``source`` into the raw and clean tables with each format; summarise each document.

    Each format is loaded into a separate warehouse under ``target``, named after the format.
    """
    files = open_landing(spark, source).read(spark)
    warehouses = [
        create_warehouse(spark, target and f"{target}/{fmt.name}", file_format=fmt)
        for fmt in formats
    ]
    return union_all(
        run_in_parallel(
            spark,
            *(
                partial(_load_and_describe, warehouse, files)
                for warehouse in warehouses
            ),
        )
    )


def _load_and_describe(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    load_files(warehouse, files)
    rebuild_tasks = (partial(rebuild_clean, warehouse, spec) for spec in CLEAN_TABLES)
    headers, players, deliveries = run_in_parallel(warehouse.spark, *rebuild_tasks)
    raw_dates = warehouse.read(RAW).select(
        *LINEAGE,
        extract_text(parse_verbatim("meta"), "$.created", warehouse.null_tokens).alias(
            "created_text"
        ),
        extract_text(parse_verbatim("info"), "$.dates[0]", warehouse.null_tokens).alias(
            "date_text"
        ),
    )
    documents = lookup_join(raw_dates, headers, LINEAGE)
    count_sources = {"player_rows": players, "delivery_rows": deliveries}
    for count_column, df in count_sources.items():
        documents = lookup_join(
            documents,
            df.groupBy(*LINEAGE).agg(count("*").alias(count_column)),
            LINEAGE,
            "left",
        )
    return documents.fillna(0, list(count_sources)).select(
        lit(warehouse.file_format.name).alias("format_name"),
        "stg_file_name",
        "stg_file_row_number",
        "created_text",
        "date_text",
        MATCH_KEY,
        "match_stage",
        "city",
        "match_result",
        "winner",
        "match_referee",
        *count_sources,
    )
