"""Check joins, running aggregates and connected components against reference results when one key has a third of the rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lag, lit, pmod, row_number, when

from scorebook.operators import ordered
from scorebook.operators.graph import connected_components
from scorebook.operators.joins import lookup_join, anti_join
from scorebook.reports import expected_sql
from scorebook.reports.squads import teammate_pairs
from tests.samples import header_row, squad_rows
from tests.support import (
    assert_same_rows,
    query_duckdb,
    create_df,
    get_physical_plan,
    session_settings,
    values,
    write_tables,
)


@pytest.fixture(autouse=True)
def like_large_tables(spark):
    """Make Spark plan small tables like large ones, with many partitions and no broadcast joins."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, settings):
        yield


def ordered_window():
    return Window.partitionBy("key").orderBy("at")


def create_skewed_df(spark, size):
    """Create a DataFrame where key 0 has a third of the rows. ``label`` changes rarely, so runs span blocks."""
    return spark.range(size, numPartitions=8).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id") % 101).alias("key"),
        col("id").alias("at"),
        pmod(F.hash("id"), lit(7)).alias("amount"),
        pmod(F.hash(floor(col("id") / 150)), lit(2)).alias("label"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_key_against_aggregated_side(spark, how):
    df = create_skewed_df(spark, 60_000)
    totals_df = df.filter("key < 50").groupBy("key").agg(F.sum("amount").alias("total"))
    joined_df = lookup_join(df, totals_df, ["key"], how)
    assert_same_rows(joined_df.toArrow(), df.join(totals_df, "key", how).toArrow())
    assert "skew=true" in get_physical_plan(joined_df)


def test_anti_join_preserves_duplicates_and_null_keys(spark):
    df = create_df(spark, {"key": "int"}, [(1,), (2,), (2,), (None,)])
    existing_df = create_df(spark, {"key": "int"}, [(1,), (1,), (3,), (None,)])
    assert values(anti_join(df, existing_df, ["key"])) == [None, 2, 2]


def test_row_numbers_are_ordered_and_consecutive(spark):
    numbered_df = ordered.add_row_numbers(
        create_skewed_df(spark, 900), ["key", "at"], "number", after=40
    )
    assert [
        number for *_, number in values(numbered_df, "key", "at", "number")
    ] == list(range(41, 941))
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_running_sums_match_window_function(spark):
    df = create_skewed_df(spark, 900)
    actual_df = ordered.running_sums(
        df, ["key"], ["at"], so_far=col("amount"), number=lit(1)
    )
    expected_df = df.withColumns(
        {
            "so_far": F.sum("amount").over(ordered_window()),
            "number": row_number().over(ordered_window()),
        }
    )
    assert values(actual_df, *expected_df.columns) == values(expected_df)


def test_runs_are_numbered_across_blocks(spark):
    df = create_skewed_df(spark, 900)
    changes_df = df.withColumn(
        "run", ~col("label").eqNullSafe(lag("label").over(ordered_window()))
    )
    expected_df = changes_df.withColumn("run", count_if("run").over(ordered_window()))
    assert values(
        ordered.add_run_numbers(df, ["key"], ["at"], "label", "run"),
        *expected_df.columns,
    ) == values(expected_df)


@pytest.mark.parametrize("block_rows", [3, 50])
def test_rolling_aggregates_include_rows_from_preceding_blocks(spark, block_rows):
    df = create_skewed_df(spark, 900).withColumn(
        "position", row_number().over(ordered_window())
    )
    actual_df = ordered.add_rolling_aggregates(
        df, ["key"], "position", 4, {"recent": F.sum("amount")}, block_rows
    )
    assert values(actual_df) == values(
        df.withColumn(
            "recent", F.sum("amount").over(ordered_window().rowsBetween(-4, 0))
        )
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(10, 40)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    expected = (
        [(2, 1)]
        + [(node, 10) for node in (*range(11, 40), 50)]
        + [(node, 100) for node in range(101, 160)]
    )
    assert (
        values(
            connected_components(
                create_df(spark, {"one": "int", "another": "int"}, edges)
            )
        )
        == expected
    )


def test_oversized_squad_yields_each_teammate_pair_once(spark, tmp_path):
    player_names = [f"Player {number}" for number in range(30)]
    squads = (
        squad_rows(1, "Larks", *player_names)
        + squad_rows(2, "Larks", *player_names[:3])
        + squad_rows(1, "Wrens", "Solo")
    )
    tables = write_tables(tmp_path, match_players=squads, match_details=[header_row(1)])
    assert_same_rows(
        teammate_pairs(spark, tables, piece_size=4).toArrow(),
        query_duckdb(tables, expected_sql.TEAMMATE_PAIRS),
    )
