"""Compare every job with its DuckDB reference query, on both dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from scorebook.jobs import discover_jobs
from scorebook.models import expected_sql as models_sql
from scorebook.plans import expected_sql as plans_sql
from scorebook.quality import expected_sql as quality_sql
from scorebook.reports import expected_sql as reports_sql
from scorebook.streaming import expected_sql as streaming_sql
from tests.support import (
    assert_same_rows,
    query_duckdb,
    get_physical_plan,
    write_tables,
)

JOBS = discover_jobs()

# Each reference query is named after its job. Streaming jobs produce the same table as their batch equivalents.
EXPECTED_SQL = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in (plans_sql, streaming_sql, quality_sql, reports_sql, models_sql)
    if hasattr(module, name.upper())
} | {
    "incremental_refresh": plans_sql.FULL_REFRESH,
    "stream_match_clean": plans_sql.MATCH_CLEAN,
    "stream_player_clean": plans_sql.PLAYER_CLEAN,
    "stream_delivery_clean": plans_sql.DELIVERY_CLEAN,
}

# Jobs whose results cannot be expressed in SQL. Each has dedicated tests.
JOBS_WITHOUT_SQL = {
    "raw_two_path_load",
    "check_constraints",
    "approx_distinct_players",
    "approx_score_quantiles",
    "approx_frequent_batters",
    "team_strength",
    "team_elo_ratings",
    "batter_bowler_ratings",
    "player_identity_resolution",
    "chase_win_probability",
    "innings_total_forecast",
    "batter_styles",
}


class JobOutcome(NamedTuple):
    rows: pa.Table
    plan: str
    expected: pa.Table | None


@pytest.fixture(scope="module")
def outcomes(request, spark, rough_tables, tmp_path_factory):
    """Yield a future per selected test case. Jobs run concurrently because one small job leaves most cores idle."""
    input_dirs = {
        "rough": rough_tables,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def run_job(name, tables):
        result_df = JOBS[name](spark, input_dirs[tables])
        expected = (
            query_duckdb(input_dirs[tables], EXPECTED_SQL[name])
            if name in EXPECTED_SQL
            else None
        )
        return JobOutcome(result_df.toArrow(), get_physical_plan(result_df), expected)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_job_is_covered():
    assert set(JOBS) - set(EXPECTED_SQL) == JOBS_WITHOUT_SQL


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["rough", "empty"])
def test_job_returns_expected_rows_with_scalable_plan(outcomes, name, tables):
    actual, plan, expected = outcomes[name, tables].result()
    if expected is not None:
        assert_same_rows(actual, expected)
    elif name != "check_constraints":
        assert (len(actual) == 0) == (tables == "empty")
    assert len(actual) > 0 or tables == "empty"
    for unscalable_node in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert unscalable_node not in plan
