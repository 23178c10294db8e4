"""Test jobs against hand-calculated results for a small synthetic match and a rematch, loaded from files.

Larks, over 1, Cat bowling: Ann hits 4; a wide; a no-ball with two byes; Ann hits 6; Ann is caught by Dot.
Larks, over 2, Dot bowling: six balls to Bea without a run.
Larks, over 3, Cat bowling: Bea takes 1, on which Eve is run out by Dot and Cat, and Bea retires hurt.
Wrens, over 1, Ann bowling: Cat takes 2; a leg bye; Dot is bowled.

The Larks make 15 for 3 from 10 legal balls, the Wrens 3 for 1 from 3. Ten days later the Larks win again,
in a single-delivery match in which Ann hits 6 off a no-ball.
"""

import datetime

import pytest

from scorebook.jobs import discover_jobs
from scorebook.plans.refresh import full_refresh
from tests.samples import (
    arrival_timestamp,
    ball,
    delivery_fact_row,
    delivery_row,
    document,
    header_row,
    innings,
    write_landing_file,
    landing_row,
    match_fact_row,
    raw_row,
    squad_rows,
)
from tests.support import values, write_tables

JOBS = discover_jobs()
ANN, BEA, EVE, CAT, DOT = range(1, 6)
LARKS, WRENS = 1, 2
FIRST_DAY = datetime.date(2020, 3, 1)
SECOND_DAY = datetime.date(2020, 3, 11)


def out(player, kind, *fielders):
    return {
        "player_out": player,
        "kind": kind,
        "fielders": [{"name": name} for name in fielders],
    }


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory):
    larks_balls = [
        ball(4),
        ball(0, extras={"wides": 1}),
        ball(0, extras={"noballs": 1, "byes": 2}),
        ball(6),
    ]
    larks_innings = innings(
        "Larks",
        [*larks_balls, ball(0, wickets=[out("Ann", "caught", "Dot")])],
        [ball(0, "Bea", "Dot", "Eve")] * 6,
        [
            ball(
                1,
                "Bea",
                "Cat",
                "Eve",
                wickets=[
                    out("Eve", "run out", "Dot", "Cat"),
                    out("Bea", "retired hurt"),
                ],
            )
        ],
    )
    wrens_balls = [
        ball(2, "Cat", "Ann", "Dot"),
        ball(0, "Cat", "Ann", "Dot", {"legbyes": 1}),
    ]
    wrens_innings = innings(
        "Wrens",
        [*wrens_balls, ball(0, "Dot", "Ann", "Cat", wickets=[out("Dot", "bowled")])],
    )
    common_info = {
        "players": {"Larks": ["Ann", "Bea", "Eve"], "Wrens": ["Cat", "Dot"]},
        "event": {"name": "Cup"},
        "season": 2020,
    }
    rematch_info = {
        "dates": [str(SECOND_DAY)],
        "toss": {"winner": "Wrens", "decision": "bat"},
    }
    landing_dir = tmp_path_factory.mktemp("landing")
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    write_landing_file(
        landing_dir,
        "1.json",
        document(1, played=[larks_innings, wrens_innings], **common_info),
    )
    write_landing_file(
        landing_dir,
        "2.json",
        document(
            2,
            played=[innings("Larks", [ball(6, extras={"noballs": 1})])],
            **common_info,
            **rematch_info
        ),
        1,
    )
    full_refresh(spark, str(landing_dir), warehouse_dir)
    return warehouse_dir


# Job name -> (columns to compare, expected rows). An empty string selects all columns.
EXPECTED_RESULTS = {
    "batter_runs": (
        "",
        [
            (1, "Larks", "Ann", 10),
            (1, "Larks", "Bea", 2),
            (1, "Wrens", "Cat", 2),
            (1, "Wrens", "Dot", 0),
            (2, "Larks", "Ann", 6),
        ],
    ),
    "team_totals": ("", [(1, "Larks", 16), (1, "Wrens", 3), (2, "Larks", 7)]),
    "match_score_exact": (
        "",
        [
            (1, "Larks", 12, 10, 11, 4, 15, 1, 1, 3),
            (1, "Wrens", 3, 3, 2, 1, 3, 0, 0, 1),
            (2, "Larks", 1, 0, 6, 1, 7, 0, 1, 0),
        ],
    ),
    "match_innings_totals": (
        "bowls_played_by_team_a extra_bowls_played_by_team_a total_score_by_team_a",
        [
            (1, 1, 7),
            (14, 7, 16),
        ],
    ),
    "ball_by_ball": (
        "ball_no total wides noballs byes wickets is_legal",
        [
            (1, 2, 0, 0, 0, 0, True),
            (1, 4, 0, 0, 0, 0, True),
            (1, 7, 0, 1, 0, 0, False),
            (2, 1, 0, 0, 0, 0, True),
            (2, 1, 1, 0, 0, 0, False),
            (3, 0, 0, 0, 0, 1, True),
            (3, 3, 0, 1, 2, 0, False),
            (4, 6, 0, 0, 0, 0, True),
            (5, 0, 0, 0, 0, 1, True),
            *((ball_no, 0, 0, 0, 0, 0, True) for ball_no in range(6, 12)),
            (12, 1, 0, 0, 0, 2, True),
        ],
    ),
    "batting_scorecard": (
        "",
        [
            (1, 1, "Ann", 10, 4, 1, 1, "caught"),
            (1, 1, "Bea", 1, 7, 0, 0, "retired hurt"),
            (1, 1, "Eve", 0, 0, 0, 0, "run out"),
            (1, 2, "Cat", 2, 2, 0, 0, "not out"),
            (1, 2, "Dot", 0, 1, 0, 0, "bowled"),
            (2, 1, "Ann", 6, 1, 0, 1, "not out"),
            (2, 1, "Bea", 0, 0, 0, 0, "not out"),
        ],
    ),
    "bowling_scorecard": (
        "",
        [
            (1, 1, "Cat", 4, 0, 13, 1),
            (1, 1, "Dot", 6, 1, 0, 0),
            (1, 2, "Ann", 3, 0, 2, 1),
            (2, 1, "Cat", 0, 0, 7, 0),
        ],
    ),
    "innings_progress": (
        "",
        [
            (1, 1, 1, 14, 1, 14, 1, 3, 28.0),
            (1, 1, 2, 0, 0, 14, 1, 9, 84 / 9),
            (1, 1, 3, 1, 2, 15, 3, 10, 9.0),
            (1, 2, 1, 3, 1, 3, 1, 3, 6.0),
            (2, 1, 1, 7, 0, 7, 0, 0, None),
        ],
    ),
    "partnerships": (
        "",
        [
            (1, 1, 1, "Ann", "Bea", 5, 14, 14, False),
            (1, 1, 2, "Bea", "Eve", 7, 1, 15, False),
            (1, 2, 1, "Cat", "Dot", 3, 3, 3, False),
            (2, 1, 1, "Ann", "Bea", 1, 7, 7, True),
        ],
    ),
    "fielding_record": ("", [("Cat", 0, 0, 1, 1), ("Dot", 1, 0, 1, 2)]),
    "league_standings": (
        "",
        [
            ("Cup", "2020", "Larks", 2, 0, 0, 4, 22, 10, 3, 3, pytest.approx(7.2), 1),
            ("Cup", "2020", "Wrens", 0, 2, 0, 0, 3, 3, 22, 10, pytest.approx(-7.2), 2),
        ],
    ),
    # The delivery fact has two rows for the ball with two extras, and two for the ball with two wickets.
    "batting_career": (
        "",
        [
            (ANN, "Ann", 2, 16, 6, 1, 2, 1, 16.0, 1600 / 6),
            (BEA, "Bea", 2, 2, 8, 0, 0, 0, None, 25.0),
            (EVE, "Eve", 1, 0, 0, 0, 0, 1, 0.0, None),
            (CAT, "Cat", 1, 2, 2, 0, 0, 0, None, 100.0),
            (DOT, "Dot", 1, 0, 1, 0, 0, 1, 0.0, 0.0),
        ],
    ),
    "bowling_career": (
        "",
        [
            (ANN, "Ann", 1, 3, 2, 1, 4.0, 1, 1, 2),
            (CAT, "Cat", 2, 6, 21, 1, 21.0, 1, 1, 14),
            (DOT, "Dot", 1, 6, 0, 0, 0.0, 1, 0, 0),
        ],
    ),
    "batter_bowler_matchups": (
        "",
        [
            (ANN, CAT, 2, 6, 16, 3, 1, 1600 / 6),
            (BEA, CAT, 1, 2, 2, 0, 0, 100.0),
            (BEA, DOT, 1, 6, 0, 0, 0, 0.0),
            (CAT, ANN, 1, 2, 2, 0, 0, 100.0),
            (DOT, ANN, 1, 1, 0, 0, 1, 0.0),
        ],
    ),
    "batter_form": (
        "",
        [
            (ANN, 1, 1, 1, 10, 10, 10.0, None),
            (ANN, 2, 11, 2, 6, 16, 8.0, 10),
            (BEA, 1, 1, 1, 2, 2, 2.0, None),
            (CAT, 1, 1, 1, 2, 2, 2.0, None),
            (DOT, 1, 1, 1, 0, 0, 0.0, None),
        ],
    ),
    "top_scorers_by_year": (
        "place player_name runs matches",
        [
            (1, "Ann", 16, 2),
            (2, "Bea", 2, 1),
            (3, "Cat", 2, 1),
            (4, "Dot", 0, 1),
        ],
    ),
    "team_year_record": (
        "",
        [(LARKS, 2020, 2, 2, 0, 23, 3, 2), (WRENS, 2020, 2, 0, 2, 3, 23, 0)],
    ),
    "head_to_head": ("", [(LARKS, WRENS, "Larks", "Wrens", 2, 2, 0, 2, LARKS)]),
    "toss_effect": ("", [(1, "The Meadow", "Exton", "T20", "Bat", 2, 1, 0.5, 13.0)]),
    "over_run_rates": (
        "",
        [
            ("T20", 1, 3, 24, 6, 3, 2, 8.0),
            ("T20", 2, 1, 0, 0, 0, 0, 0.0),
            ("T20", 3, 1, 2, 0, 0, 2, 2.0),
        ],
    ),
    "dismissal_cube": ("dismissals matches", [(1, 1)] * 16 + [(4, 1)] * 4),
    "venue_sixes": ("", [("The Meadow", 2)]),
    "dashboard_extract": (
        "event_date fielding_team bowler",
        [
            *[(FIRST_DAY, "Larks", "Ann")] * 3,
            *[(FIRST_DAY, "Wrens", "Cat")] * 8,
            *[(FIRST_DAY, "Wrens", "Dot")] * 6,
            (SECOND_DAY, "Wrens", "Cat"),
        ],
    ),
    "teammate_pairs": (
        "",
        [
            ("Larks", "Ann", "Bea", 2, 2),
            ("Larks", "Ann", "Eve", 2, 2),
            ("Larks", "Bea", "Eve", 2, 2),
            ("Wrens", "Cat", "Dot", 2, 0),
        ],
    ),
    "player_team_spells": (
        "spell_no first_date last_date appearances",
        [(1, FIRST_DAY, SECOND_DAY, 2)] * 5,
    ),
    "official_workload": (
        "official_name role matches",
        [
            ("Rae", "referee", 2),
            ("Ulf", "umpire", 2),
            ("Uma", "umpire", 2),
        ],
    ),
    "innings_listing": (
        "team_name over_count ball_count",
        [("Larks", 1, 1), ("Larks", 3, 12), ("Wrens", 1, 3)],
    ),
    "over_listing": (
        "over_no ball_count total_runs wicket_count",
        [
            (1, 1, 7, 0),
            (1, 3, 3, 1),
            (1, 5, 14, 1),
            (2, 6, 0, 0),
            (3, 1, 1, 2),
        ],
    ),
    "delivery_extras": (
        "extra_type extra_runs",
        [
            *[(None, None)] * 12,
            ("byes", 2),
            ("legbyes", 1),
            *[("noballs", 1)] * 2,
            ("wides", 1),
        ],
    ),
    "squad_listing": ("player_name", sorted(["Ann", "Bea", "Cat", "Dot", "Eve"] * 2)),
    "clean_lineage": (
        "stg_file_name header_rows player_rows delivery_rows",
        [
            ("1.json", 1, 5, 17),
            ("2.json", 1, 5, 1),
        ],
    ),
    "layer_summary": (
        "table_name row_count documents",
        [
            ("deliveries", 18, 2),
            ("match_details", 2, 2),
            ("match_players", 10, 2),
            ("match_raw", 2, 2),
        ],
    ),
    "fact_reconciliation": ("", []),
    "check_ball_totals": ("", []),
}


@pytest.fixture(scope="module")
def flawed(tmp_path_factory):
    """Write plain tables seeded with one example of each issue that the data quality checks detect."""
    return write_tables(
        tmp_path_factory.mktemp("flawed"),
        match_files=[
            landing_row("stage/a.json", [document(1) | {"info": None}, 5]),
            landing_row("stage/b.json", "{"),
        ],
        match_raw=[
            raw_row(
                {
                    "meta": {},
                    "info": {"city": "", "players": {"Larks": ["Ann", None]}},
                    "innings": [innings("", [ball()])],
                }
            )
        ],
        match_details=[
            header_row(1),
            header_row(1, "again.json", 2, venue="the meadow, Exton"),
            header_row(2, winner="NA", city=None),
            header_row(None),
        ],
        match_players=[
            *squad_rows(1, "Larks", "Ann", "Bea"),
            *squad_rows(8, "Wrens", "Ann"),
            *squad_rows(8, "Kites", "Kim"),
        ],
        deliveries=[
            delivery_row(1, 1, runs=None),
            delivery_row(1, 2, runs=1000),
            delivery_row(1, 3, extras=2, total=3, extra_type="byes", extra_runs=1),
            delivery_row(9, bowler="Ann", non_striker=None),
        ],
        stored_teams=[(1, "Larks"), (2, "Wrens")],
        stored_match_facts=[
            match_fact_row(1),
            match_fact_row(2, bowls_played_by_team_a=2),
            match_fact_row(
                3, team_b_id=7, bowls_played_by_team_a=1, total_score_by_team_a=5
            ),
        ],
        stored_delivery_facts=[
            delivery_fact_row(match_id) for match_id in (2, 3, 4, 4)
        ],
    )


EXPECTED_FINDINGS = {
    "check_ball_totals": (
        "delivery_no finding typed_extras",
        [
            (1, "missing_runs", 0),
            (2, "total_differs", 0),
            (3, "extras_differ", 1),
        ],
    ),
    "check_match_key": (
        "",
        [
            (None, 1, 1, 1, arrival_timestamp(0), arrival_timestamp(0)),
            (1, 2, 2, 2, arrival_timestamp(0), arrival_timestamp(2)),
        ],
    ),
    "check_clean_references": (
        "",
        [("deliveries", 9, 1, "9.json"), ("match_players", 8, 2, "8.json")],
    ),
    "check_not_null": (
        "column_name checked_rows null_rows",
        [
            ("batter", 1, 0),
            ("bowler", 1, 0),
            ("country", 2, 0),
            ("match_type_number", 1, 1),
            ("match_type_number", 2, 2),
            ("over_no", 1, 0),
            ("player_name", 2, 1),
            ("team_name", 1, 1),
        ],
    ),
    "check_numeric_width": ("", [(1, "Larks", "total_score", 1002, 3)]),
    "check_star_references": (
        "column_name orphan_rows orphan_keys",
        [
            ("batter_id", 4, 1),
            ("bowler_id", 4, 1),
            ("match_id", 2, 1),
            ("match_type_id", 3, 1),
            ("non_striker_id", 4, 1),
            ("referee_id", 3, 1),
            ("team_a_id", 0, 0),
            ("team_b_id", 1, 1),
            ("team_id", 0, 0),
            ("team_id", 0, 0),
            ("toss_winner_team_id", 0, 0),
            ("venue_id", 3, 1),
            ("winner_team_id", 0, 0),
        ],
    ),
    "unlisted_players": ("", [(1, "Cat", 3, True), (9, "Ann", 1, False)]),
    "match_fact_exclusions": ("", [(2, "no_deliveries", 3)]),
    "fact_reconciliation": (
        "",
        [
            (1, "no_delivery_rows", 0, None, 0, None),
            (2, "rows_differ", 2, 1, 0, 1),
            (3, "runs_differ", 1, 1, 5, 1),
            (4, "no_match_row", None, 2, None, 2),
        ],
    ),
    "venue_name_variants": (
        "",
        [
            ("The Meadow", "the meadow", "The Meadow", 2),
            ("the meadow, Exton", "the meadow", "The Meadow", 1),
        ],
    ),
    "team_networks": (
        "",
        [("Kites", "Kites", 1, 0), ("Larks", "Larks", 2, 1), ("Wrens", "Larks", 2, 1)],
    ),
    "info_key_profile": (
        "key_name json_type row_count null_token_rows",
        [
            ("city", "string", 1, 1),
            ("players", "object", 1, 0),
        ],
    ),
    "stage_preview": (
        "row_number meta_type info_type innings_count",
        [
            (1, "object", "null", 2),
            (2, "missing", "missing", None),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_output_matches_hand_calculated_results(spark, scored, name):
    columns, expected = EXPECTED_RESULTS[name]
    assert values(JOBS[name](spark, scored), *columns.split()) == expected


@pytest.mark.parametrize("name", EXPECTED_FINDINGS)
def test_quality_checks_detect_seeded_issues(spark, flawed, name):
    columns, expected = EXPECTED_FINDINGS[name]
    assert values(JOBS[name](spark, flawed), *columns.split()) == expected


def test_standings_use_full_overs_for_all_out_teams_and_compare_net_run_rates_exactly(
    spark, tmp_path
):
    def add_tied_match(match_number, *team_scores):
        teams = {"first_team": team_scores[0][0], "second_team": team_scores[1][0]}
        headers.append(
            header_row(
                match_number,
                event_name="Cup",
                season="1",
                overs="5",
                winner="NA",
                match_result="Tie",
                **teams
            )
        )
        for team, runs in team_scores:
            deliveries.extend(
                delivery_row(
                    match_number,
                    n,
                    team_name=team,
                    runs=runs * (n == 0),
                    player_out="Ann",
                )
                for n in range(10)
            )
            deliveries.append(
                delivery_row(match_number, team_name=team, innings_no=3, runs=99)
            )

    # Both leaders are ahead by three runs in thirty balls, though in floating point 0.3 - 0.2 is less than 0.2 - 0.1.
    headers, deliveries = [], []
    add_tied_match(1, ("Auks", 9), ("Crows", 6))
    add_tied_match(2, ("Bats", 6), ("Doves", 3))
    standings_df = JOBS["league_standings"](
        spark, write_tables(tmp_path, match_details=headers, deliveries=deliveries)
    )
    assert values(
        standings_df, "position", "team_name", "points", "runs_for", "balls_for"
    ) == [
        (1, "Auks", 1, 9, 30),
        (2, "Bats", 1, 6, 30),
        (3, "Crows", 1, 6, 30),
        (4, "Doves", 1, 3, 30),
    ]
