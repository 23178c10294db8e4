"""Reports for inspecting files in the landing zone without ingesting them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from scorebook.functions.json_values import get_json_type, get_array_length
from scorebook.operators.documents import (
    OVERSIZED,
    ROOT_KEYS,
    split_files,
    with_content_key,
)
from scorebook.operators.joins import lookup_join, select_renamed
from scorebook.plans.load import open_load_target
from scorebook.schemas import RAW
from scorebook.sources.formats import STANDARD, FileFormat
from scorebook.sources.landing import open_landing
from scorebook.sources.scratch import materialize
from scorebook.sources.warehouse import open_warehouse


def file_inventory(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List each landed file with its size, content hash, copy count and status ('loaded', 'new' or 'copy').

    ``target`` is the warehouse to compare against. It defaults to the raw table in ``source``, if one exists.
    Files too large to read have the status 'oversized' and a null ``content_key``.
    """
    landed_files = with_content_key(open_landing(spark, source).read(spark))
    files = materialize(
        landed_files.select(
            "file_name", "load_path", "modified_ts", "size_bytes", "content_key"
        ),
        "files",
    )
    content_stats = files.groupBy("content_key").agg(
        count("*").alias("copies"),
        F.min(struct("modified_ts", "file_name")).alias("first"),
    )
    warehouse = (
        open_warehouse(spark, target) if target else open_load_target(spark, source)
    )
    loaded_keys = select_renamed(
        warehouse.read(RAW), content_key="stg_file_hashkey"
    ).distinct()
    content_stats = lookup_join(
        content_stats,
        loaded_keys.withColumn("is_loaded", lit(True)),
        ["content_key"],
        "left",
    )
    is_first = col("file_name") == col("first.file_name")
    status = (
        when(col("is_loaded"), "loaded")
        .when(is_first, "new")
        .when(~is_first, "copy")
        .otherwise(OVERSIZED)
    )
    inventory = lookup_join(files, content_stats, ["content_key"], "left").fillna(
        1, ["copies"]
    )
    return inventory.select(*files.columns, "copies", status.alias("status"))


def stage_preview(
    spark: SparkSession, source: str, file_format: FileFormat = STANDARD
) -> DataFrame:
    """List all landed documents, including unloadable ones, with the JSON types of their top-level fields."""
    document = col("document")
    files = with_content_key(open_landing(spark, source).read(spark))
    return split_files(files, file_format.split_root_array).select(
        "file_name",
        "row_number",
        "content_key",
        "modified_ts",
        *(
            coalesce(get_json_type(document, f"$.{key}"), lit("missing")).alias(
                f"{key}_type"
            )
            for key in ROOT_KEYS
        ),
        get_array_length(document, "$.innings").alias("innings_count"),
    )
