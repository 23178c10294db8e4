"""Reports that query the raw documents directly, for profiling a feed before relying on the clean tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_variant_get,
)

from scorebook.functions.arrays import length_or_zero, array_sum
from scorebook.functions.json_values import (
    extract_date,
    extract_integer,
    get_json_type,
    parse,
    parse_verbatim,
    extract_text,
)
from scorebook.operators import flatten
from scorebook.schemas import MATCH_KEY, RAW
from scorebook.sources.warehouse import open_warehouse

SOURCE = ("stg_file_name", "stg_file_row_number")


def raw_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract typed format metadata and match attributes from each raw row."""
    raw, null_tokens = _read_raw(spark, folder)
    meta = col("meta")
    return (
        flatten.with_parsed_info(raw)
        .withColumn("meta", parse_verbatim("meta"))
        .select(
            *SOURCE,
            extract_text(meta, "$.data_version", null_tokens).alias("data_version"),
            extract_date(meta, "$.created").alias("created"),
            extract_integer(meta, "$.revision").alias("revision"),
            MATCH_KEY,
            *(
                flatten.info_text(name, null_tokens).alias(name)
                for name in (
                    "match_type",
                    "season",
                    "team_type",
                    "overs",
                    "city",
                    "venue",
                )
            ),
        )
    )


def info_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the keys and JSON types in ``info``, and when each was seen, to detect schema drift and null tokens."""
    raw, null_tokens = _read_raw(spark, folder)
    entries = try_variant_get(parse("info"), "$", "map<string,variant>")
    value = col("value")
    is_null_token = (col("json_type") == "string") & extract_text(
        value, "$", null_tokens
    ).isNull()
    return (
        raw.select("stg_modified_ts", explode(entries).alias("key_name", "value"))
        .withColumn("json_type", coalesce(get_json_type(value), lit("null")))
        .groupBy("key_name", "json_type")
        .agg(
            count("*").alias("row_count"),
            count_if(is_null_token).alias("null_token_rows"),
            F.min("stg_modified_ts").alias("first_seen"),
            F.max("stg_modified_ts").alias("last_seen"),
        )
    )


def squad_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per squad entry, including entries that would be rejected from the clean table."""
    raw, null_tokens = _read_raw(spark, folder)
    return flatten.squad_entries(raw, null_tokens).select(
        *SOURCE, MATCH_KEY, "country", "player_name"
    )


def innings_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per innings with its over and ball counts."""
    raw, null_tokens = _read_raw(spark, folder)
    return flatten.explode_innings(raw, "struct<batter:string>", null_tokens).select(
        *SOURCE,
        MATCH_KEY,
        "innings_no",
        "team_name",
        length_or_zero("overs").alias("over_count"),
        array_sum("overs", lambda over: length_or_zero(over["deliveries"]))
        .cast("int")
        .alias("ball_count"),
    )


def over_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per over with its ball, run and wicket totals."""
    raw, null_tokens = _read_raw(spark, folder)
    delivery_schema = (
        "struct<runs:struct<total:string>, wickets:array<struct<kind:string>>>"
    )
    return flatten.overs(raw, delivery_schema, null_tokens).select(
        *SOURCE,
        MATCH_KEY,
        "innings_no",
        "team_name",
        "over_position",
        "over_no",
        length_or_zero("deliveries").cast("bigint").alias("ball_count"),
        array_sum(
            "deliveries", lambda ball: ball["runs"]["total"].try_cast("int")
        ).alias("total_runs"),
        array_sum("deliveries", lambda ball: length_or_zero(ball["wickets"])).alias(
            "wicket_count"
        ),
    )


def delivery_extras(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ball and extra type, keeping balls without extras. Wickets are not exploded."""
    raw, null_tokens = _read_raw(spark, folder)
    return flatten.explode_balls_with_extras(raw, null_tokens).select(
        MATCH_KEY,
        "team_name",
        "over_no",
        "bowler",
        "batter",
        "non_striker",
        "runs",
        "extras",
        "total",
        "extra_type",
        "extra_runs",
    )


def official_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match count and the first and last match dates per official and role."""
    raw, null_tokens = _read_raw(spark, folder)
    return (
        flatten.explode_officials(raw, null_tokens)
        .dropna(subset=MATCH_KEY)
        .groupBy("official_name", "role")
        .agg(
            count_distinct(MATCH_KEY).alias("matches"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )


def _read_raw(spark: SparkSession, folder: str) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the raw table and its feed's null tokens."""
    warehouse = open_warehouse(spark, folder)
    return warehouse.read(RAW), warehouse.null_tokens
