"""Tables with one current row per key, maintained by streaming upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from scorebook.operators.joins import lookup_join
from scorebook.operators.versions import get_first_per_key
from scorebook.schemas import TableSpec
from scorebook.sources.table import ConcurrentWriteError
from scorebook.sources.warehouse import Warehouse
from scorebook.streaming.running import BatchWriter, start_stream

# Number of change batches after which a table is compacted to its current rows.
MAX_CHANGE_BATCHES = 24

EPOCH_COLUMN = "epoch"


class LiveTable:
    """A merge-on-read table: each upsert appends only changed rows, and reads return the latest row per key.

    Upserts are idempotent, and their cost scales with the number of changes rather than the table size.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        max_change_batches: int = MAX_CHANGE_BATCHES,
    ):
        self.warehouse = warehouse
        self.table = warehouse.table(spec)
        self.spec = spec
        self.max_change_batches = max_change_batches

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``keys_df``, whose columns must be part of the key."""
        version = self.table.version()
        changes_df = self.table.read(version, numbered=True)
        if keys_df is not None:
            changes_df = lookup_join(changes_df, keys_df, keys_df.columns, "left_semi")
        if version.last > max(version.first, 1):
            changes_df = get_first_per_key(
                changes_df.withColumn("age", -col("batch")), self.spec.key, ["age"]
            )
        return changes_df.select(*self.spec.columns)

    def has_applied(self, epoch_id: int) -> bool:
        """Return whether to skip this micro-batch as a replay. Epoch 0 overwrites the table, so it can safely rerun."""
        return 0 < epoch_id <= self.table.version().progress.get(EPOCH_COLUMN, 0)

    def upsert(self, changes_df: DataFrame, epoch_id: int) -> DataFrame:
        """Upsert ``changes_df``, which must have one row per key, and return the written rows.

        ``epoch_id`` identifies the stream's micro-batch; epoch 0 overwrites the table.
        """
        if epoch_id == 0:
            return self.table.replace(changes_df, {EPOCH_COLUMN: epoch_id})
        written_df = self.table.append(changes_df, {EPOCH_COLUMN: epoch_id})
        version = self.table.version()
        if version.last - version.first >= self.max_change_batches:
            self.table.replace(self.read())
        return written_df

    def add(
        self, increments_df: DataFrame, count_columns: Sequence[str], epoch_id: int
    ) -> None:
        """Increment each key's ``count_columns`` by ``increments_df``, unless this micro-batch was already applied."""
        group_columns = [
            name for name in self.spec.columns if name not in count_columns
        ]
        df = increments_df.select(*self.spec.columns)
        if self.has_applied(epoch_id):
            return
        if epoch_id > 0:
            existing_df = self.read(df.select(*self.spec.key).distinct()).select(
                *self.spec.key, *count_columns
            )
            df = df.unionByName(
                lookup_join(
                    df.select(*group_columns).distinct(), existing_df, self.spec.key
                )
            )
        self.upsert(
            df.groupBy(*group_columns).agg(
                *(F.sum(name).alias(name) for name in count_columns)
            ),
            epoch_id,
        )

    def follow(
        self,
        aggregated_df: DataFrame,
        sources: Sequence[TableSpec],
        trigger_interval: str | None,
    ) -> StreamingQuery:
        """Keep the table in sync with ``aggregated_df``, a streaming aggregation grouped by the table's key."""
        return self.feed(
            aggregated_df, self.upsert, sources, trigger_interval, mode="update"
        )

    def feed(
        self,
        df: DataFrame,
        batch_writer: BatchWriter,
        sources: Sequence[TableSpec],
        trigger_interval: str | None,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the streaming query that updates this table from ``df``.

        If any of the ``sources`` is overwritten, the query fails to avoid double counting.
        Restarting it rebuilds the table.
        """
        checkpoint_path = self._checkpoint(sources)

        def write_unless_replaced(batch_df: DataFrame, epoch_id: int) -> None:
            if self._checkpoint(sources) != checkpoint_path:
                raise ConcurrentWriteError(
                    f"A source of {self.spec.name} has been replaced; start its stream again"
                )
            batch_writer(batch_df, epoch_id)

        return start_stream(
            df, write_unless_replaced, checkpoint_path, trigger_interval, mode
        )

    def _checkpoint(self, sources: Sequence[TableSpec]) -> str:
        first_batches = (
            str(self.warehouse.table(source).version().first) for source in sources
        )
        return self.warehouse.checkpoint("-".join([self.spec.name, *first_batches]))
