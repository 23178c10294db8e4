"""File loaders: streaming ingestion from a landing area into the raw table.

Each loader tracks processed files in its own checkpoint. Content is deduplicated against the
raw table alone, so any number of loaders can write to it.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scorebook.plans.load import describe_documents, load_files, open_load_target
from scorebook.schemas import RAW
from scorebook.sources.folders import Folder
from scorebook.sources.formats import FileFormat
from scorebook.sources.landing import POLLED, WATCHED, Landing, open_landing
from scorebook.sources.warehouse import Warehouse, create_warehouse
from scorebook.streaming.arrivals import stream_landed_files
from scorebook.streaming.running import await_all, start_stream

POLL_INTERVAL = "5 minutes"
WATCH_INTERVAL = "10 seconds"


def start_loader(
    warehouse: Warehouse, landing: Landing, every: str | None = None
) -> StreamingQuery:
    """Ingest the files this loader has not yet processed, at trigger interval ``every`` or once."""
    landing_uri = Folder(warehouse.spark, landing.path).qualified()
    checkpoint_name = f"loader-{landing.load_path or 'all'}-{hashlib.sha256(landing_uri.encode()).hexdigest()[:12]}"
    return start_stream(
        stream_landed_files(warehouse, landing),
        lambda files_df, _: load_files(warehouse, files_df),
        warehouse.checkpoint(checkpoint_name),
        every,
    )


def start_scheduled_load(
    warehouse: Warehouse, landing: Landing, every: str = POLL_INTERVAL
) -> StreamingQuery:
    """Start a loader that polls a managed directory on a schedule."""
    return start_loader(warehouse, landing, every)


def start_auto_ingest(
    warehouse: Warehouse, landing: Landing, every: str = WATCH_INTERVAL
) -> StreamingQuery:
    """Start a loader that ingests files from an object-store directory within seconds of their arrival."""
    return start_loader(warehouse, landing, every)


def poll_landings(warehouse: Warehouse, landings: Sequence[Landing]) -> None:
    """Poll all ``landings`` once, ingesting their new files concurrently."""
    await_all(start_loader(warehouse, landing) for landing in landings)


def raw_scheduled_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    file_format: FileFormat | None = None,
) -> DataFrame:
    """Poll the managed directory of the landing area ``source`` once and list the ingested documents."""
    return _poll_once(
        create_warehouse(spark, target, file_format=file_format), source, POLLED
    )


def raw_auto_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    file_format: FileFormat | None = None,
) -> DataFrame:
    """Poll the watched directory of the landing area ``source`` once and list the ingested documents."""
    return _poll_once(
        open_load_target(spark, source, target, file_format), source, WATCHED
    )


def raw_two_path_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    file_format: FileFormat | None = None,
) -> DataFrame:
    """Load both directories concurrently into one raw table and list the ingested documents."""
    return _poll_once(
        create_warehouse(spark, target, file_format=file_format),
        source,
        POLLED,
        WATCHED,
    )


def _poll_once(warehouse: Warehouse, source: str, *load_paths: str) -> DataFrame:
    raw_table = warehouse.table(RAW)
    previous_batch = raw_table.version().last
    poll_landings(
        warehouse,
        [open_landing(warehouse.spark, source, load_path) for load_path in load_paths],
    )
    return describe_documents(raw_table.read(after=previous_batch))
