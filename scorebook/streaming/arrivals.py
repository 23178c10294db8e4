"""Stream every file in a landing area, including those Spark skips.

Spark's file source skips empty and hidden files. A separate scan records them in a small warehouse
table, which is streamed and unioned with the directory stream.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from scorebook.schemas import LANDED_FILES, RAW_LAYER, TableSpec
from scorebook.sources.folders import Folder
from scorebook.sources.landing import Landing, LandingFolder
from scorebook.sources.scratch import new_scratch_path
from scorebook.sources.warehouse import Warehouse
from scorebook.streaming.running import start_stream

OVERLOOKED_FILES = TableSpec(
    "overlooked_files",
    RAW_LAYER,
    {"landing": "string"} | LANDED_FILES.columns | {"size_bytes": "bigint"},
)


def stream_landed_files(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Scan the landing area for overlooked files, then return a stream of all its files."""
    files_df = landing.stream(warehouse.spark)
    if not isinstance(landing, LandingFolder):
        return files_df
    record_overlooked_files(warehouse, landing)
    return files_df.unionByName(
        _filter_by_load_path(warehouse.table(OVERLOOKED_FILES).stream(), landing).drop(
            "landing"
        )
    )


def record_overlooked_files(warehouse: Warehouse, landing: Landing) -> None:
    """Record the files skipped by Spark's file source that no earlier scan has found."""
    spark = warehouse.spark
    overlooked_entries = (
        landing.overlooked(spark) if isinstance(landing, LandingFolder) else []
    )

    def get_new_files(existing_df: DataFrame) -> DataFrame:
        recorded_names = {
            name
            for name, in _filter_by_load_path(existing_df, landing)
            .select("file_name")
            .collect()
        }
        new_entries = [
            entry for entry in overlooked_entries if entry.name not in recorded_names
        ]
        files_df = (
            landing.fetch(spark, new_entries) if new_entries else existing_df.limit(0)
        )
        return files_df.withColumn(
            "landing", lit(Folder(spark, landing.path).qualified())
        )

    if overlooked_entries:
        warehouse.table(OVERLOOKED_FILES).extend(get_new_files)


def start_overlooked_file_scanner(
    warehouse: Warehouse, landing: Landing, trigger_interval: str
) -> StreamingQuery:
    """Scan for overlooked files every ``trigger_interval``, so long-running streams of ``landing`` pick them up."""
    rate_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_stream(
        rate_df,
        lambda *_: record_overlooked_files(warehouse, landing),
        new_scratch_path(warehouse.spark, "sweeper"),
        trigger_interval,
    )


def _filter_by_load_path(files_df: DataFrame, landing: LandingFolder) -> DataFrame:
    files_df = files_df.filter(
        col("landing") == Folder(files_df.sparkSession, landing.path).qualified()
    )
    return (
        files_df.filter(col("load_path") == landing.load_path)
        if landing.load_path
        else files_df
    )
