"""Data quality checks for the clean tables and the rows that would be loaded into them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    lower,
    struct,
    substring_index,
    trim,
    when,
)

from scorebook.functions.cricket import zero_if_null, sum_or_zero
from scorebook.operators.balls import BALL_KEY, RUN_COLUMNS
from scorebook.operators.facts import PLAYER_ROLES
from scorebook.operators.flatten import delivery_rows, squad_entries
from scorebook.operators.joins import lookup_join, union_all
from scorebook.operators.versions import LOAD_ORDER, get_first_document_rows
from scorebook.quality.constraints import count_violations, not_null_rules
from scorebook.schemas import (
    DELIVERY_CLEAN,
    LINEAGE,
    MATCH_KEY,
    MATCH_CLEAN,
    PLAYER_CLEAN,
    RAW,
)
from scorebook.sources.scratch import materialize
from scorebook.sources.warehouse import open_warehouse


def match_key_violations(headers: DataFrame) -> DataFrame:
    """Return duplicate and null match keys. A ``versions`` count of 1 means the headers have identical content."""
    content_columns = [name for name in headers.columns if name not in LINEAGE]
    return (
        headers.groupBy(MATCH_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*LINEAGE)).alias("documents"),
            count_distinct(struct(*content_columns)).alias("versions"),
            F.min("stg_modified_ts").alias("first_arrival"),
            F.max("stg_modified_ts").alias("last_arrival"),
        )
        .filter((col("row_count") > 1) | col(MATCH_KEY).isNull())
    )


def check_match_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return primary key violations in the match headers."""
    return match_key_violations(open_warehouse(spark, folder).read(MATCH_CLEAN))


def header_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return each header value that differs between a match's earliest and latest documents.

    The fact tables keep each match as first loaded, so they don't reflect these corrections.
    """
    content_columns = [
        name for name in MATCH_CLEAN.columns if name not in (MATCH_KEY, *LINEAGE)
    ]
    header = struct(*LOAD_ORDER, *content_columns)
    changes = [
        struct(
            lit(name).alias("column_name"),
            col(f"first.{name}").cast("string").alias("first_value"),
            col(f"latest.{name}").cast("string").alias("latest_value"),
        )
        for name in content_columns
    ]
    return (
        open_warehouse(spark, folder)
        .read(MATCH_CLEAN)
        .dropna(subset=MATCH_KEY)
        .groupBy(MATCH_KEY)
        .agg(F.min(header).alias("first"), F.max(header).alias("latest"))
        .filter(col("first") != col("latest"))
        .select(
            MATCH_KEY,
            col("latest.stg_file_name").alias("latest_file"),
            inline(array(*changes)),
        )
        .filter(~col("first_value").eqNullSafe(col("latest_value")))
    )


def check_clean_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return matches that have squad entries or deliveries but no header."""
    warehouse = open_warehouse(spark, folder)
    counts_per_file = union_all(
        [
            warehouse.read(spec)
            .groupBy(MATCH_KEY, "stg_file_name")
            .count()
            .withColumn("table_name", lit(spec.plain_name))
            for spec in (PLAYER_CLEAN, DELIVERY_CLEAN)
        ]
    )
    return (
        lookup_join(
            counts_per_file,
            warehouse.read(MATCH_CLEAN).select(MATCH_KEY).distinct(),
            [MATCH_KEY],
            "left_anti",
        )
        .groupBy("table_name", MATCH_KEY)
        .agg(
            F.sum("count").alias("orphan_rows"),
            F.min("stg_file_name").alias("first_file"),
        )
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count the flattened raw rows that would violate each not-null constraint, as a pre-load check."""
    raw = open_warehouse(spark, folder).read(RAW)
    counts = [
        count_violations(df, spec.name, not_null_rules(spec))
        for spec, df in (
            (PLAYER_CLEAN, squad_entries(raw)),
            (DELIVERY_CLEAN, delivery_rows(raw)),
        )
    ]
    return union_all(counts).drop("rule").withColumnRenamed("violations", "null_rows")


def check_ball_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return balls with null run values, an inconsistent total, or extras that differ from the sum by extra type."""
    max_run_exprs = [F.max(name).alias(name) for name in RUN_COLUMNS]
    balls = (
        get_first_document_rows(open_warehouse(spark, folder).read(DELIVERY_CLEAN))
        .groupBy(*BALL_KEY, "extra_type")
        .agg(*max_run_exprs, F.max("extra_runs").alias("extra_runs"))
        .groupBy(*BALL_KEY)
        .agg(
            *max_run_exprs,
            sum_or_zero(when(col("extra_type").isNotNull(), col("extra_runs"))).alias(
                "typed_extras"
            ),
        )
    )
    finding = (
        when(
            col("runs").isNull() | col("extras").isNull() | col("total").isNull(),
            "missing_runs",
        )
        .when(zero_if_null("runs") + col("extras") != col("total"), "total_differs")
        .when(col("typed_extras") != col("extras"), "extras_differ")
    )
    return balls.select(
        *BALL_KEY, finding.alias("finding"), *RUN_COLUMNS, "typed_extras"
    ).dropna(subset="finding")


def unlisted_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return players who bat or bowl in a match but are not listed in either squad."""
    warehouse = open_warehouse(spark, folder)
    deliveries = warehouse.read(DELIVERY_CLEAN)
    squad_players = (
        warehouse.read(PLAYER_CLEAN).select(MATCH_KEY, "player_name").distinct()
    )
    player_key = [MATCH_KEY, "player_name"]

    def explode_players(df: DataFrame) -> DataFrame:
        return df.select(*BALL_KEY, explode(array(*PLAYER_ROLES)).alias("player_name"))

    # Find the few unlisted players first, so balls are counted only for the affected matches.
    players = explode_players(deliveries).select(*player_key).distinct().dropna()
    unlisted = materialize(
        lookup_join(players, squad_players, player_key, "left_anti"), "unlisted"
    )
    affected_deliveries = lookup_join(
        deliveries, unlisted.select(MATCH_KEY).distinct(), [MATCH_KEY], "left_semi"
    )
    ball_counts = (
        lookup_join(explode_players(affected_deliveries), unlisted, player_key)
        .distinct()
        .groupBy(*player_key)
        .agg(count("*").alias("balls"))
    )
    matches_with_squads = squad_players.select(
        MATCH_KEY, lit(True).alias("has_squads")
    ).distinct()
    return lookup_join(ball_counts, matches_with_squads, [MATCH_KEY], "left").fillna(
        False, "has_squads"
    )


def venue_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return venue names that differ only in case, padding or a city suffix, with the most frequent spelling."""
    spellings = (
        open_warehouse(spark, folder)
        .read(MATCH_CLEAN)
        .dropna(subset="venue")
        .groupBy("venue")
        .agg(count_distinct(MATCH_KEY).alias("matches"))
        .withColumn("base_name", lower(trim(substring_index("venue", ",", 1))))
    )
    preferred_names = (
        spellings.groupBy("base_name")
        .agg(
            F.min(struct(-col("matches"), "venue")).alias("best"),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
        .select("base_name", col("best.venue").alias("preferred_name"))
    )
    return lookup_join(spellings, preferred_names, ["base_name"]).select(
        "venue", "base_name", "preferred_name", "matches"
    )
