"""Live tables: current match versions, boundaries per venue and weekly file arrivals.

These streams have no watermark, because corrections can arrive years late and must still be applied.
Their state is stored on disk and partitioned by key. Each ``start_`` function runs at trigger interval
``every``, or once if it is omitted; the corresponding job runs once and returns the table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, trunc
from pyspark.sql.streaming import StreamingQuery

from scorebook.functions.arrays import array_sum
from scorebook.functions.cricket import count_boundaries
from scorebook.functions.json_values import parse_elements
from scorebook.operators import flatten
from scorebook.operators.joins import lookup_join, union_all
from scorebook.operators.versions import LOAD_ORDER
from scorebook.schemas import (
    DELIVERY_FACT,
    LINEAGE_COLUMNS,
    MART_LAYER,
    MATCH_KEY,
    MATCH_FACT,
    RAW,
    VENUE_DIM,
    TableSpec,
    columns_of_type,
)
from scorebook.sources.landing import Landing, open_landing
from scorebook.sources.scratch import materialize
from scorebook.sources.warehouse import Warehouse, create_warehouse, open_warehouse
from scorebook.streaming.arrivals import stream_landed_files
from scorebook.streaming.live_table import LiveTable
from scorebook.streaming.running import await_all

CURRENT_MATCHES = TableSpec(
    "current_matches",
    MART_LAYER,
    {
        MATCH_KEY: "bigint",
        "revision": "bigint",
        "event_date": "date",
        "venue": "string",
        "winner": "string",
    }
    | {"batter_runs": "bigint"}
    | LINEAGE_COLUMNS,
    key=(MATCH_KEY,),
)

VENUE_BOUNDARIES = TableSpec(
    "venue_boundaries",
    MART_LAYER,
    {"venue_id": "bigint", "venue_name": "string", "city": "string"}
    | columns_of_type("bigint", "delivery_rows", "fours", "sixes"),
    key=("venue_id",),
)

# Intermediate per-match counts. Rows with a null ``venue_id`` are pending; the others were added
# to the venue totals in micro-batch ``epoch``.
MATCH_BOUNDARIES = TableSpec(
    "match_boundaries",
    MART_LAYER,
    columns_of_type("bigint", "match_id", "epoch") | VENUE_BOUNDARIES.columns,
    key=("match_id",),
)

WEEKLY_ARRIVALS = TableSpec(
    "weekly_arrivals",
    MART_LAYER,
    {"load_path": "string", "week_start": "date"}
    | columns_of_type("bigint", "files", "total_bytes", "malformed_files")
    | {"last_arrival": "timestamp_ntz"},
    key=("load_path", "week_start"),
)


def start_current_matches(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the highest revision of each match, breaking ties by the most recently loaded document."""
    documents_df = flatten.with_parsed_info(warehouse.table(RAW).stream()).filter(
        col(MATCH_KEY).isNotNull()
    )
    candidate = struct(
        flatten.revision().alias("revision"),
        *LOAD_ORDER,
        flatten.event_date().alias("event_date"),
        flatten.info_text("venue", warehouse.null_tokens).alias("venue"),
        flatten.winner(warehouse.null_tokens).alias("winner"),
        _total_batter_runs().alias("batter_runs"),
    )
    latest_df = (
        documents_df.select(MATCH_KEY, candidate.alias("candidate"))
        .groupBy(MATCH_KEY)
        .agg(F.max("candidate").alias("current"))
        .select(MATCH_KEY, "current.*")
    )
    return LiveTable(warehouse, CURRENT_MATCHES).follow(latest_df, [RAW], every)


def match_revision_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and return the current row for each match, including late and out-of-order corrections."""
    warehouse = open_warehouse(spark, folder)
    await_all([start_current_matches(warehouse)])
    return LiveTable(warehouse, CURRENT_MATCHES).read()


def start_venue_boundaries(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally count delivery fact rows, fours and sixes per venue.

    Each micro-batch is aggregated by match and joined to the current match fact to look up the venue. Counts
    for a match missing from that table stay pending until it arrives. The tables themselves hold the state;
    the epoch ID is committed with their rows to prevent double counting on replay.
    """
    venue_table = LiveTable(warehouse, VENUE_BOUNDARIES)
    match_table = LiveTable(warehouse, MATCH_BOUNDARIES)
    count_columns = ("delivery_rows", "fours", "sixes")

    def build_match_counts(batch_df: DataFrame, epoch_id: int) -> DataFrame:
        counts_df = batch_df.groupBy("match_id").agg(
            count("is_delivery").alias("delivery_rows"), *count_boundaries()
        )
        if epoch_id > 0:
            counts_df = materialize(counts_df, "due")
            pending_df = (
                match_table.read(counts_df.select("match_id"))
                .filter(isnull("venue_id"))
                .select(*counts_df.columns)
            )
            counts_df = (
                counts_df.union(pending_df)
                .groupBy("match_id")
                .agg(*(F.sum(name).alias(name) for name in count_columns))
            )
        venues_df = warehouse.read(VENUE_DIM).select("venue_id", "venue_name", "city")
        match_venues_df = lookup_join(
            warehouse.read(MATCH_FACT).select("match_id", "venue_id"),
            venues_df,
            ["venue_id"],
        )
        return lookup_join(
            counts_df.filter("delivery_rows > 0"), match_venues_df, ["match_id"], "left"
        ).withColumn("epoch", lit(epoch_id))

    def update_venue_totals(batch_df: DataFrame, epoch_id: int) -> None:
        if match_table.has_applied(epoch_id):
            match_counts_df = match_table.read().filter(col("epoch") == epoch_id)
        else:
            match_counts_df = match_table.upsert(
                build_match_counts(batch_df, epoch_id), epoch_id
            )
        venue_table.add(
            match_counts_df.dropna(subset="venue_id"), count_columns, epoch_id
        )

    deliveries_df = (
        warehouse.table(DELIVERY_FACT)
        .stream()
        .select("match_id", "runs", lit(True).alias("is_delivery"))
    )
    combined_df = union_all(
        [deliveries_df, warehouse.table(MATCH_FACT).stream().select("match_id")]
    )
    return venue_table.feed(combined_df, update_venue_totals, [DELIVERY_FACT], every)


def stream_venue_sixes(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and return the counts of delivery rows, fours and sixes per venue."""
    warehouse = open_warehouse(spark, folder)
    await_all([start_venue_boundaries(warehouse)])
    return LiveTable(warehouse, VENUE_BOUNDARIES).read()


def start_weekly_arrivals(
    warehouse: Warehouse, landing: Landing, every: str | None = None
) -> StreamingQuery:
    """Count files, bytes and malformed files per load path and week. Weeks start on Monday."""
    files_df = stream_landed_files(warehouse, landing).select(
        "load_path",
        "modified_ts",
        trunc(col("modified_ts").cast("date"), "week").alias("week_start"),
        "size_bytes",
        parse_elements(col("file_text")).isNull().alias("is_malformed"),
    )
    weekly_df = files_df.groupBy(*WEEKLY_ARRIVALS.key).agg(
        count("*").alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
        count_if("is_malformed").alias("malformed_files"),
        F.max("modified_ts").alias("last_arrival"),
    )
    return LiveTable(warehouse, WEEKLY_ARRIVALS).follow(weekly_df, [], every)


def stream_weekly_arrivals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh and return the weekly metrics for the landing area ``source``, stored in the warehouse ``target``."""
    warehouse = create_warehouse(spark, target)
    await_all([start_weekly_arrivals(warehouse, open_landing(spark, source))])
    return LiveTable(warehouse, WEEKLY_ARRIVALS).read()


def _total_batter_runs() -> Column:
    def sum_over_runs(over: Column) -> Column:
        return array_sum(
            over["deliveries"],
            lambda delivery: delivery["runs"]["batter"].try_cast("int"),
        )

    innings = flatten.parse_innings("struct<runs:struct<batter:string>>")
    return array_sum(innings, lambda item: array_sum(item["overs"], sum_over_runs))
