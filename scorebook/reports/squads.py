"""Player team history and teammate reports built from the clean player table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from scorebook.operators.joins import lookup_join
from scorebook.operators.ordered import add_run_numbers
from scorebook.operators.versions import get_first_documents
from scorebook.schemas import MATCH_KEY, MATCH_CLEAN, PLAYER_CLEAN
from scorebook.sources.scratch import materialize
from scorebook.sources.warehouse import Warehouse, open_warehouse

# Lineups larger than this are split into hash buckets for the self-join. A real lineup fits in one bucket.
PIECE_SIZE = 64


def appearances(warehouse: Warehouse, *header_columns: str) -> DataFrame:
    """Return one row per match, team and player, with columns from the match's first header (null if missing)."""
    players = warehouse.read(PLAYER_CLEAN).select(
        MATCH_KEY, col("country").alias("team_name"), "player_name"
    )
    headers = get_first_documents(warehouse.read(MATCH_CLEAN), *header_columns).select(
        MATCH_KEY, *header_columns
    )
    return lookup_join(players.distinct(), headers, [MATCH_KEY], "left")


def player_team_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Group each player's consecutive appearances for a team into spells. Rejoining a team starts a new spell."""
    dated_appearances = appearances(open_warehouse(spark, folder), "event_date").dropna(
        subset="event_date"
    )
    return (
        add_run_numbers(
            dated_appearances,
            ["player_name"],
            ["event_date", MATCH_KEY, "team_name"],
            "team_name",
            "spell_no",
        )
        .groupBy(
            "player_name", col("spell_no").cast("int").alias("spell_no"), "team_name"
        )
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            count("*").alias("appearances"),
        )
    )


def teammate_pairs(
    spark: SparkSession, folder: str, piece_size: int = PIECE_SIZE
) -> DataFrame:
    """Count the matches each pair of teammates played and won together.

    Players are paired within a single match lineup rather than across a team's whole history, so
    the cost is linear in the number of matches. Oversized lineups are hashed into buckets, and each
    pair of buckets gets its own join key to spread the work across tasks.
    """
    lineup_keys = [MATCH_KEY, "team_name"]
    players = materialize(
        appearances(open_warehouse(spark, folder), "winner"), "appearances"
    )
    bucket_counts = players.groupBy(*lineup_keys).agg(
        ceil(count("*") / piece_size).alias("pieces")
    )
    bucket_id = pmod(xxhash64("player_name"), col("pieces"))
    bucketed = lookup_join(players, bucket_counts, lineup_keys).select(
        *lineup_keys,
        "player_name",
        col("winner").eqNullSafe(col("team_name")).alias("won"),
        bucket_id.alias("own"),
        explode(sequence(lit(0).cast("bigint"), col("pieces") - 1)).alias("other"),
    )
    left = bucketed.withColumnsRenamed(
        {"player_name": "player_a", "own": "piece_a", "other": "piece_b"}
    )
    right = bucketed.withColumnsRenamed(
        {"player_name": "player_b", "own": "piece_b", "other": "piece_a"}
    )
    return (
        lookup_join(
            left,
            right.drop("won"),
            [*lineup_keys, "piece_a", "piece_b"],
            also="player_a < player_b",
        )
        .groupBy("team_name", "player_a", "player_b")
        .agg(count("*").alias("matches"), count_if("won").alias("wins"))
    )
