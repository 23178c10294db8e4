"""The three streaming consumers of the raw table. Each independently populates one clean table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scorebook.plans.clean import REBUILT_THROUGH, TRANSFORMS
from scorebook.schemas import (
    CLEAN_TABLES,
    DELIVERY_CLEAN,
    MATCH_CLEAN,
    PLAYER_CLEAN,
    RAW,
    RAW_LAYER,
    TableSpec,
)
from scorebook.sources.table import ConcurrentWriteError
from scorebook.sources.warehouse import Warehouse, open_warehouse
from scorebook.streaming.running import await_all, start_stream


def start_consumer(
    warehouse: Warehouse, spec: TableSpec, every: str | None = None
) -> StreamingQuery:
    """Clean unprocessed raw rows and append them to the table ``spec``, at trigger interval ``every`` or once.

    The epoch ID is committed with each micro-batch, so a replay after a restart is detected and
    skipped. After the table is rebuilt, a new consumer starts after the raw rows covered by the rebuild.
    """
    table = warehouse.table(spec)
    start_version = table.version()
    consumer_name = f"{spec.name}-{start_version.first}"

    def append_batch(batch_df: DataFrame, epoch_id: int) -> None:
        current_version = table.version()
        if current_version.first != start_version.first:
            raise ConcurrentWriteError(
                f"{spec.name} has been rebuilt; start its consumer again"
            )
        if epoch_id > current_version.progress.get(consumer_name, -1):
            table.append(batch_df, {consumer_name: epoch_id}, current_version)

    raw_df = warehouse.table(RAW).stream(
        after=start_version.progress.get(REBUILT_THROUGH, 0 if table.imported else -1)
    )
    return start_stream(
        TRANSFORMS[spec](raw_df, warehouse.null_tokens),
        append_batch,
        warehouse.checkpoint(consumer_name),
        every,
    )


def process_backlog(
    warehouse: Warehouse, specs: Sequence[TableSpec] = CLEAN_TABLES
) -> None:
    """Run the consumers for ``specs`` concurrently until they have processed all available raw rows."""
    await_all(start_consumer(warehouse, spec) for spec in specs)


def stream_match_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Append the match headers from unprocessed raw rows and return the full table."""
    return _refresh_and_read(spark, folder, MATCH_CLEAN)


def stream_player_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Append the squad entries from unprocessed raw rows and return the full table."""
    return _refresh_and_read(spark, folder, PLAYER_CLEAN)


def stream_delivery_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Append the deliveries from unprocessed raw rows and return the full table."""
    return _refresh_and_read(spark, folder, DELIVERY_CLEAN)


def _refresh_and_read(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    warehouse = open_warehouse(spark, folder, [RAW_LAYER])
    process_backlog(warehouse, [spec])
    return warehouse.read(spec)
