"""Tests that delivery-level metrics are computed in tasks of bounded size, regardless of session settings."""

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from scorebook.models import forecasts
from scorebook.operators import versions
from scorebook.reports import expected_sql, scorecards
from scorebook.schemas import DELIVERY_CLEAN, MATCH_KEY
from scorebook.sources.warehouse import open_warehouse
from tests.samples import delivery_row, header_row
from tests.support import (
    assert_same_rows,
    query_duckdb,
    create_df,
    get_plan_node_inputs,
    session_settings,
    values,
    write_tables,
)

MATCH_NUMBERS = range(64)


@pytest.fixture
def tables(spark, tmp_path, monkeypatch):
    """Write matches sized to fill one task each, with the session set to a single shuffle partition."""
    rows = [
        row
        for match_number in MATCH_NUMBERS
        for row in (
            delivery_row(match_number),
            delivery_row(match_number),
            delivery_row(match_number, 2, player_out="Ann", player_out_kind="bowled"),
            delivery_row(match_number, over_no=2, batter="Dot", runs=4, total=4),
            delivery_row(match_number, 3, "later.json", day=1),
        )
    ]
    monkeypatch.setattr(versions, "TASK_ROWS", len(rows) // len(MATCH_NUMBERS))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield write_tables(
            tmp_path,
            deliveries=rows,
            match_details=[header_row(n, overs="2") for n in MATCH_NUMBERS],
        )


def max_matches_per_partition(df):
    return max(
        values(
            df.groupBy(spark_partition_id()).agg(
                count_distinct(MATCH_KEY).alias("matches")
            ),
            "matches",
        )
    )


@pytest.mark.parametrize(
    "job",
    [
        scorecards.innings_progress,
        scorecards.match_score_exact,
        scorecards.batting_scorecard,
        scorecards.bowling_scorecard,
        scorecards.partnerships,
    ],
)
def test_partition_count_scales_with_delivery_count(spark, tables, job):
    result_df = job(spark, tables)
    assert max_matches_per_partition(result_df) <= 6
    assert_same_rows(
        result_df.toArrow(),
        query_duckdb(tables, getattr(expected_sql, job.__name__.upper())),
    )


@pytest.mark.parametrize("broadcast_matches", [0, 10])
def test_deduplicates_reloaded_matches_without_dropping_other_rows(
    spark, monkeypatch, broadcast_matches
):
    monkeypatch.setattr(versions, "CROWDED_MATCH_ROWS", 20)
    monkeypatch.setattr(versions, "BROADCAST_MATCHES", broadcast_matches)
    rows = [delivery_row(1), delivery_row(1, 2)] * 50 + [
        delivery_row(2),
        delivery_row(None),
    ]
    rows += [
        delivery_row(match_number, 3, "later.json", day=1)
        for match_number in (1, 2, None)
    ]
    deduped_df = versions.get_first_document_deliveries(
        create_df(spark, DELIVERY_CLEAN.columns, rows)
    )
    assert any(
        "first" in columns
        for _, columns in get_plan_node_inputs(deduped_df, "BroadcastExchange")
    ) == bool(broadcast_matches)
    assert values(deduped_df, MATCH_KEY, "delivery_no") == [
        (None, 1),
        (None, 3),
        (1, 1),
        (1, 2),
        (2, 1),
    ]


def test_halfway_features_use_bounded_partitions_without_sorting_overs(spark, tables):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        features_df = forecasts.build_halfway_features(open_warehouse(spark, tables))
        assert [
            columns
            for _, columns in get_plan_node_inputs(features_df, "Sort")
            if "over_no" in columns
        ] == []
        assert max_matches_per_partition(features_df) <= 6
        assert values(
            features_df, MATCH_KEY, "halfway_score", "wickets", "final_score"
        ) == [(n, 2, 1, 6) for n in MATCH_NUMBERS]
