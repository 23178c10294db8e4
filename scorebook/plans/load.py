"""Load landing files into the raw table, deduplicating by content hash and quarantining invalid input.

A load first hashes the files and uses that metadata alone to find the ones with new content. Only those are
parsed, once, and written directly from the partitions that read them. Rejected documents are stored separately
in the same batch, and the quarantine table lists them for every copy of their file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, json_array_length, lit, struct

from scorebook.operators.documents import (
    FILE_COLUMNS,
    OVERSIZED,
    screen_documents,
    with_content_key,
)
from scorebook.operators.flatten import with_parsed_info
from scorebook.operators.joins import lookup_join, anti_join, select_renamed, union_all
from scorebook.operators.versions import get_first_per_key
from scorebook.schemas import (
    LINEAGE,
    MATCH_KEY,
    RAW,
    RAW_LAYER,
    REJECTS,
    SCREENED_CONTENTS,
)
from scorebook.session import run_in_parallel
from scorebook.sources.folders import Folder
from scorebook.sources.formats import FileFormat
from scorebook.sources.landing import open_landing
from scorebook.sources.scratch import materialize
from scorebook.sources.table import Table, Version
from scorebook.sources.warehouse import Warehouse, create_warehouse

# Maximum number of file names to broadcast. If both the selected and skipped lists exceed it, use a shuffle join.
BROADCAST_FILES = 1_000_000


def load_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Append and return the valid documents from ``files`` with new content; quarantine the invalid ones.

    Load state is derived from the raw table itself, so loads are idempotent and can run
    concurrently without creating duplicates.
    """
    files, raw, rejects = (
        with_content_key(files),
        warehouse.table(RAW),
        warehouse.table(REJECTS),
    )
    previous_batch = raw.version().last
    file_metadata, processed_contents = run_in_parallel(
        warehouse.spark,
        lambda: materialize(files.select(*FILE_COLUMNS), "listing"),
        lambda: screened_contents(warehouse),
    )

    def get_new_documents(_: DataFrame) -> DataFrame:
        latest_processed = (
            processed_contents
            if raw.version().last == previous_batch
            else screened_contents(warehouse)
        )
        return screen_documents(
            select_new_content_files(files, file_metadata, latest_processed),
            warehouse.file_format.split_root_array,
        )

    def get_new_rejects(existing_df: DataFrame) -> DataFrame:
        rejected_documents = lookup_join(
            file_metadata,
            processed_contents.dropna().unionByName(
                _find_rejects(raw, raw.version(), previous_batch)
            ),
            ["content_key"],
        )
        oversized_files = file_metadata.filter("content_key is null").withColumns(
            {"row_number": lit(0), "reason": lit(OVERSIZED)}
        )
        reject_struct = struct(*REJECTS.columns).alias("reject")
        all_rejects = rejected_documents.unionByName(oversized_files).distinct()
        return anti_join(
            all_rejects.select(reject_struct),
            existing_df.select(reject_struct),
            ["reject"],
        ).select("reject.*")

    appended_df = raw.extend(get_new_documents, unit="stg_file_hashkey")
    run_in_parallel(
        warehouse.spark,
        lambda: rejects.extend(get_new_rejects),
        lambda: screened_contents(warehouse),
    )
    rejects.compact()
    return appended_df


def select_new_content_files(
    files: DataFrame, file_metadata: DataFrame, processed_contents: DataFrame
) -> DataFrame:
    """Use ``file_metadata`` to select the earliest file for each content hash not in ``processed_contents``."""
    files = files.dropna(subset="file_text")
    file_metadata = file_metadata.dropna(subset="content_key")
    candidates = (
        anti_join(file_metadata, processed_contents, ["content_key"])
        .groupBy(*FILE_COLUMNS)
        .count()
    )
    selected_metadata = materialize(
        get_first_per_key(candidates, ["content_key"], ["modified_ts", "file_name"]),
        "taken",
    )
    key_count, duplicate_count = selected_metadata.selectExpr(
        "count(*)", "count_if(count > 1)"
    ).first()
    if not key_count:
        return files.limit(0)

    # Broadcast the selected or skipped file keys, if small enough, to avoid shuffling the file contents.
    file_keys = selected_metadata.select(*FILE_COLUMNS)
    join_type = "left_semi"
    if key_count > BROADCAST_FILES:
        file_keys = materialize(
            lookup_join(file_metadata, file_keys, FILE_COLUMNS, "left_anti"), "skipped"
        )
        join_type = "left_anti"
        key_count = file_keys.count()
    selected_files = lookup_join(
        files,
        broadcast(file_keys) if key_count <= BROADCAST_FILES else file_keys,
        FILE_COLUMNS,
        join_type,
    )
    return (
        selected_files.dropDuplicates(list(FILE_COLUMNS))
        if duplicate_count
        else selected_files
    )


def screened_contents(warehouse: Warehouse) -> DataFrame:
    """Record the load outcomes per content hash for new raw batches and return the outcomes for all batches."""
    raw = warehouse.table(RAW)

    def get_load_outcomes(version: Version, after: int) -> DataFrame:
        loaded_hashes = select_renamed(
            raw.read(version, after), content_key="stg_file_hashkey"
        ).distinct()
        return union_all([_find_rejects(raw, version, after), loaded_hashes])

    return warehouse.table(SCREENED_CONTENTS).summarize(raw, get_load_outcomes)


def _find_rejects(raw: Table, version: Version, after: int) -> DataFrame:
    rejected_documents = raw.set_aside(version, after)
    return select_renamed(
        rejected_documents,
        content_key="stg_file_hashkey",
        row_number="stg_file_row_number",
        reason="reason",
    )


def describe_documents(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the lineage, match number and innings count of each raw row, plus any ``extra_columns``."""
    innings_count = json_array_length("innings").alias("innings_count")
    return with_parsed_info(raw).select(
        *LINEAGE, col(MATCH_KEY), innings_count, *extra_columns
    )


def open_load_target(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    file_format: FileFormat | None = None,
) -> Warehouse:
    """Open the warehouse at ``target``, defaulting to a temporary one seeded with any raw table in ``source``."""
    if target or not (Folder(spark, source) / f"{RAW.plain_name}.parquet").exists():
        return create_warehouse(spark, target, file_format=file_format)
    return create_warehouse(
        spark, imports=source, layers=[RAW_LAYER], file_format=file_format
    )


def raw_bulk_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    file_format: FileFormat | None = None,
) -> DataFrame:
    """Load all files in the landing area ``source`` into the raw table; summarise the appended documents."""
    warehouse = open_load_target(spark, source, target, file_format)
    return describe_documents(
        load_files(warehouse, open_landing(spark, source).read(spark))
    )


def load_rejects(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    file_format: FileFormat | None = None,
) -> DataFrame:
    """Load the landing area ``source``; return every file or document rejected by any load, with the reason."""
    warehouse = create_warehouse(spark, target, file_format=file_format)
    load_files(warehouse, open_landing(spark, source).read(spark))
    return warehouse.read(REJECTS)
