"""Join helpers that handle skewed keys.

None of these helpers forces a broadcast. Teams, players and matches all grow with the data, so Spark
broadcasts a side only after checking its size, and shuffles otherwise.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from scorebook.functions.arrays import array_literal


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on the shared ``keys`` and the additional SQL condition ``also``.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    which is not the case for a side that was just grouped by the join keys. Recomputing its keys forces
    that shuffle, and costs nothing when the side is broadcast.
    """
    rekeyed = lookup_df.selectExpr(
        *(f"greatest({key}, {key}) as _other_{key}" for key in keys),
        f"* except ({', '.join(keys)})",
    )
    key_condition = " and ".join(f"{key} = _other_{key}" for key in keys)
    return df.join(rekeyed, expr(f"{key_condition} and ({also})"), how).drop(
        *(f"_other_{key}" for key in keys)
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to the smaller side of a :func:`lookup_join`.

    That side should have few rows per key. The larger side is then streamed without a sort, and neither side
    is collected for a broadcast.
    """
    return df.hint("shuffle_hash")


def can_broadcast(df: DataFrame) -> bool:
    """Return whether this materialized table's size is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def anti_join(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` are not in ``existing``.

    The existing keys are first filtered to those present in ``df``. A small incremental batch therefore
    scans the key columns of a large table but neither shuffles nor broadcasts them.
    """
    matched_keys = lookup_join(
        existing.select(*keys), df.select(*keys).distinct(), keys, "left_semi"
    ).distinct()
    return lookup_join(df, matched_keys, keys, "left_anti")


def select_renamed(df: DataFrame, **aliases: str) -> DataFrame:
    """Select and rename columns given as ``new_name="old_name"``, e.g. for a role-playing dimension."""
    return df.selectExpr(*(f"{old} as {new}" for new, old in aliases.items()))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], columns: Mapping[str, str]
) -> DataFrame:
    """Embed a few ``rows`` in the query plan as literals. Unlike ``createDataFrame``, this starts no Python workers."""
    fields = ", ".join(f"`{name}`:{data_type}" for name, data_type in columns.items())
    return spark.tvf.inline(
        array_literal([dict(zip(columns, row)) for row in rows], f"struct<{fields}>")
    )
