"""Select one document per match when duplicates and corrections produce several."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, struct

from scorebook.operators.joins import hint_shuffle_hash, lookup_join
from scorebook.schemas import LINEAGE, MATCH_KEY
from scorebook.sources.scratch import materialize

LOAD_ORDER = (
    "stg_modified_ts",
    "stg_file_name",
    "stg_file_row_number",
    "stg_file_hashkey",
)

# Target number of delivery rows for a task that keeps per-ball state in memory.
TASK_ROWS = 250_000

# A match with more rows than this has been loaded many times, so it is deduplicated before going to a single task.
CROWDED_MATCH_ROWS = 10_000

# Maximum number of matches whose first documents are broadcast, at about 200 bytes each.
BROADCAST_MATCHES = 100_000


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key in ascending ``order``.

    Uses an aggregate rather than a window, so partial aggregation reduces skewed keys before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    first_rows = df.groupBy(*keys).agg(
        F.min(struct(*order, *other_columns)).alias("first")
    )
    return first_rows.select(*keys, "first.*").select(*df.columns)


def get_first_documents(df: DataFrame, *columns: str) -> DataFrame:
    """Return the match key, lineage and header ``columns`` of the first document for each non-null match key."""
    keyed_rows = df.filter(col(MATCH_KEY).isNotNull()).select(
        MATCH_KEY, *LINEAGE, *columns
    )
    return get_first_per_key(keyed_rows, [MATCH_KEY], LOAD_ORDER)


def get_first_document_rows(df: DataFrame) -> DataFrame:
    """Return the rows of each match's first document in ``df``, keeping duplicate rows.

    The join's build side holds only the few matches with multiple documents. The join needs no sort and its output
    is partitioned by match, so aggregates per ball, over or innings need no further shuffle.
    """
    multi_doc_matches = (
        df.select(MATCH_KEY, *LINEAGE)
        .distinct()
        .groupBy(MATCH_KEY)
        .agg(F.min(_load_order_key()).alias("first"), count("*").alias("documents"))
        .filter(col("documents") > 1)
    )
    return lookup_join(
        df,
        hint_shuffle_hash(multi_doc_matches),
        [MATCH_KEY],
        "left_anti",
        f"not {_same_document_condition('first')}",
    )


def get_first_document_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the rows of each match's first document, partitioned by match with about ``TASK_ROWS`` rows per task.

    Spark sizes tasks by compressed bytes and session settings, which are poor predictors of per-ball memory use.
    The partition count is therefore based on the row count, so a larger table gets more tasks rather than larger ones.
    Duplicate rows may or may not be removed.
    """
    match_stats = materialize(
        deliveries.groupBy(MATCH_KEY, *LINEAGE)
        .count()
        .groupBy(MATCH_KEY)
        .agg(
            F.min(_load_order_key()).alias("first"),
            count("*").alias("documents"),
            F.sum("count").alias("rows"),
        ),
        "matches",
    )
    is_multi_doc = col("documents") > 1
    is_oversized = col("rows") > CROWDED_MATCH_ROWS
    total_rows, n_multi_doc, n_oversized = match_stats.agg(
        F.sum("rows"), count_if(is_multi_doc), count_if(is_oversized)
    ).first()

    multi_doc_matches = match_stats.filter(is_multi_doc).select(MATCH_KEY, "first")
    multi_doc_matches = (
        broadcast(multi_doc_matches)
        if n_multi_doc <= BROADCAST_MATCHES
        else hint_shuffle_hash(multi_doc_matches)
    )
    df = lookup_join(
        deliveries,
        multi_doc_matches,
        [MATCH_KEY],
        "left_anti",
        f"not {_same_document_condition('first')}",
    )
    if n_oversized:
        oversized = materialize(
            match_stats.filter(is_oversized).select(MATCH_KEY), "crowded"
        )
        df = lookup_join(df, oversized, [MATCH_KEY], "left_anti").union(
            lookup_join(df, oversized, [MATCH_KEY], "left_semi").distinct()
        )
    parallelism = deliveries.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, math.ceil((total_rows or 0) / TASK_ROWS)), MATCH_KEY
    )


def filter_by_documents(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Keep rows that come from ``documents`` (at most one per match) and add each document's other columns."""
    selected_documents = documents.withColumn("wanted", _load_order_key()).drop(
        *LINEAGE
    )
    return lookup_join(
        df, selected_documents, [MATCH_KEY], also=_same_document_condition("wanted")
    ).drop("wanted")


def _load_order_key() -> Column:
    """Return a struct that identifies a row's document and sorts in load order."""
    return struct(*LOAD_ORDER)


def _same_document_condition(position: str) -> str:
    """Build a SQL condition that matches a row's lineage to the load order key in the ``position`` column.

    'is true' keeps the lineage columns out of the join keys, so later per-match steps can reuse the join's shuffle.
    """
    same_lineage = " and ".join(f"{name} = {position}.{name}" for name in LOAD_ORDER)
    return f"({same_lineage}) is true"
