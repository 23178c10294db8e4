"""Test report behaviour not covered by the SQL comparison: row order, scan pruning and approximation error."""

import bisect
import re

import pytest

from scorebook.reports import expected_sql, raw, scorecards, sketches, star
from tests.samples import delivery_fact_row
from tests.support import (
    query_duckdb,
    get_physical_plan,
    session_settings,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (star.venue_sixes, expected_sql.VENUE_SIXES),
        (scorecards.batter_runs, expected_sql.BATTER_RUNS),
        (scorecards.team_totals, expected_sql.TEAM_TOTALS),
    ],
    ids=["venue_sixes", "batter_runs", "team_totals"],
)
def test_row_order_matches_reference_sql(spark, rough_tables, job, sql):
    assert [row.asDict() for row in job(spark, rough_tables).collect()] == query_duckdb(
        rough_tables, sql
    ).to_pylist()


def test_scans_push_down_filters_and_prune_columns(spark, rough_tables):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        sixes_plan = get_physical_plan(star.venue_sixes(spark, rough_tables))
        single_match_plan = get_physical_plan(
            scorecards.batter_runs(spark, rough_tables).where(
                "match_type_number = 9001"
            )
        )
        attributes_plan = get_physical_plan(raw.raw_attributes(spark, rough_tables))
    assert (
        "EqualTo(runs,6)" in sixes_plan
        and "ReadSchema: struct<match_id:bigint,runs:int>" in sixes_plan
    )
    assert "EqualTo(match_type_number,9001)" in single_match_plan
    assert "innings" not in re.search("ReadSchema: .*", attributes_plan).group()


def test_approx_distinct_players_are_within_five_percent(spark, rough_tables):
    estimates = {
        row.period: row
        for row in sketches.approx_distinct_players(spark, rough_tables).collect()
    }
    exact = query_duckdb(rough_tables, expected_sql.EXACT_DISTINCT_PLAYERS).to_pylist()
    assert set(estimates) == {row["period"] for row in exact}
    for row in exact:
        assert estimates[row["period"]].delivery_rows == row["delivery_rows"]
        for column in ("batters", "bowlers", "matchups"):
            assert estimates[row["period"]][column] == pytest.approx(
                row[column], rel=0.05, abs=2
            )


def test_approx_quantiles_are_observed_scores_within_one_percent_rank_error(
    spark, data_dir
):
    tables = str(data_dir / "sf0.1")
    exact = (
        query_duckdb(tables, expected_sql.EXACT_SCORES)
        .to_pandas()
        .groupby("match_type")["score"]
        .apply(sorted)
    )
    estimates = sketches.approx_score_quantiles(spark, tables).collect()
    assert {row.match_type: row.scores for row in estimates} == exact.apply(
        len
    ).to_dict()
    for row in estimates:
        for column, quantile in sketches.QUANTILES.items():
            scores = exact[row.match_type]
            assert row[column] in scores
            assert (
                bisect.bisect_left(scores, row[column])
                <= (quantile + 0.01) * len(scores) + 1
            )
            assert (
                bisect.bisect_right(scores, row[column])
                >= (quantile - 0.01) * len(scores) - 1
            )


def test_finds_frequent_batters_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    batters = [1] * 30_000 + [2] * 200 + [3] * 99
    batters += range(10, 10 + 100_000 - len(batters))
    tables = write_tables(
        tmp_path,
        stored_delivery_facts=[delivery_fact_row(1, batter_id=key) for key in batters],
    )
    exact_counts = (
        query_duckdb(tables, expected_sql.EXACT_BATTER_ROWS)
        .to_pandas()
        .set_index("batter_id")
        .row_count
    )
    estimates = sketches.approx_frequent_batters(spark, tables).collect()
    assert sorted(row.batter_id for row in estimates) == [1, 2]
    for row in estimates:
        assert row.total_rows == 100_000
        assert row.estimated_rows == pytest.approx(exact_counts[row.batter_id], abs=100)
