"""Row numbering and running aggregates over groups of any size.

A regular window processes a whole group in one task. Here the rows are range-partitioned into evenly
sized blocks, so a large group spans many blocks. Each block is processed independently, then adjusted
by an offset computed from the preceding blocks. ``order`` must uniquely identify a row within its group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from scorebook.functions.arrays import array_literal
from scorebook.operators.joins import lookup_join
from scorebook.sources.scratch import materialize

BLOCK_COLUMN = "_block"

# Number of consecutive rows of a group that :func:`add_rolling_aggregates` assigns to one task.
ROLLING_BLOCK_ROWS = 100_000


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in ``order``, starting at ``after + 1``."""
    blocks = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                BLOCK_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        ),
        "numbered",
    )
    # Collects only one row per partition. The generated ids are consecutive within a partition.
    block_stats = sorted(
        blocks.groupBy(BLOCK_COLUMN).agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (block_stats[-1][0] + 1 if block_stats else 0)
    for block_id, min_id, row_count in block_stats:
        offsets[block_id] = after + 1 - min_id
        after += row_count
    offset = get(array_literal(offsets, "bigint"), col(BLOCK_COLUMN))
    return blocks.withColumn(output_col, col(output_col) + offset).drop(BLOCK_COLUMN)


def running_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named expression. Values must be non-null."""
    blocks = _partition_into_blocks(df.withColumns(values), keys, order)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocks.groupBy(*keys, BLOCK_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in values))
        .select(
            *keys,
            BLOCK_COLUMN,
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in values
            ),
        )
        .dropna()
    )
    cumulative_window = _cumulative_block_window(keys, order)
    local_sums = blocks.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in values}
    )
    return (
        _join_block_offsets(local_sums, offsets, keys)
        .withColumns(
            {name: col(name) + coalesce(f"_carried_{name}", lit(0)) for name in values}
        )
        .drop(BLOCK_COLUMN, *(f"_carried_{name}" for name in values))
    )


def add_run_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Number runs of consecutive rows with the same non-null ``value_col``, from 1 per group (gaps and islands)."""
    previous_value = lag(value_col).over(
        Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order)
    )
    local_runs = (
        _partition_into_blocks(df, keys, order)
        .withColumn(output_col, ~col(value_col).eqNullSafe(previous_value))
        .withColumn(
            output_col, count_if(output_col).over(_cumulative_block_window(keys, order))
        )
    )
    block_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    # A run that crosses a block boundary was already counted in the previous block.
    is_continuation = (
        col("opens_with").eqNullSafe(lag("closes_with").over(block_window)).cast("int")
    )
    cumulative_runs = F.sum(col("runs") - col("continued")).over(block_window)
    offsets = (
        local_runs.groupBy(*keys, BLOCK_COLUMN)
        .agg(
            F.max(output_col).alias("runs"),
            min_by(value_col, output_col).alias("opens_with"),
            max_by(value_col, output_col).alias("closes_with"),
        )
        .withColumn("continued", is_continuation)
        .select(*keys, BLOCK_COLUMN, (cumulative_runs - col("runs")).alias("_carried"))
        .filter(col("_carried") != 0)
    )
    return (
        _join_block_offsets(local_runs, offsets, keys)
        .withColumn(output_col, col(output_col) + coalesce("_carried", lit(0)))
        .drop(BLOCK_COLUMN, "_carried")
    )


def add_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    lookback: int,
    aggregates: dict[str, Column],
    block_rows: int = ROLLING_BLOCK_ROWS,
) -> DataFrame:
    """Add ``aggregates`` computed over the current row and the ``lookback`` preceding rows.

    ``position_col`` must number each group's rows consecutively. The trailing rows of a block are
    replicated into the next one, so that every block has its full lookback window.
    """
    primary_block = floor(col(position_col) / block_rows)
    last_overlap_block = floor((col(position_col) + lookback) / block_rows)
    rolling_window = (
        Window.partitionBy(*keys, BLOCK_COLUMN)
        .orderBy(position_col)
        .rowsBetween(-lookback, 0)
    )
    return (
        df.withColumn(
            BLOCK_COLUMN, explode(sequence(primary_block, last_overlap_block))
        )
        .withColumns(
            {
                name: aggregate.over(rolling_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(col(BLOCK_COLUMN) == primary_block)
        .drop(BLOCK_COLUMN)
    )


def _partition_into_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # Range bounds are sampled, so materialize the blocks to keep them stable across both reads.
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            BLOCK_COLUMN, spark_partition_id()
        ),
        "blocks",
    )


def _cumulative_block_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys, BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _join_block_offsets(
    df: DataFrame, offsets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Safe to broadcast: only one group can cross each block boundary, so there is at most one row per block.
    return lookup_join(df, broadcast(offsets), [*keys, BLOCK_COLUMN], "left")
