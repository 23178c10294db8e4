"""Tests for flattening raw documents into match headers, squad entries, officials and deliveries."""

import datetime

import pytest

from scorebook.operators import flatten
from scorebook.schemas import RAW
from tests.samples import ball, document, innings, raw_row
from tests.support import create_df, get_physical_plan, values


@pytest.fixture
def raw(spark):
    return lambda *documents: create_df(
        spark, RAW.columns, [raw_row(content) for content in documents]
    )


def test_maps_outcomes_to_result_labels(raw):
    no_winner_outcomes = [{"result": result} for result in ("tie", "no result", "draw")]
    outcomes = [{"winner": "Wrens", "result": "tie"}, *no_winner_outcomes, {}]
    headers_df = flatten.match_headers(
        raw(*(document(n, outcome=outcome) for n, outcome in enumerate(outcomes)))
    )
    assert values(headers_df, "match_type_number", "match_result", "winner") == [
        (0, "Result Declared", "Wrens"),
        (1, "Tie", "NA"),
        (2, "No Result", "NA"),
        (3, "draw", "NA"),
        (4, None, "NA"),
    ]


def test_match_stage_uses_match_number_and_falls_back_to_stage_name(raw):
    events = [
        {"match_number": 12, "stage": "Final"},
        {"match_number": None, "stage": "Final"},
        {},
    ]
    headers_df = flatten.match_headers(
        raw(*(document(1, event=event) for event in events))
    )
    assert values(headers_df, "match_stage") == ["12", "Final", "NA"]


def test_uses_first_date_as_event_date_and_capitalises_toss_decision(raw):
    content = document(
        1, dates=["2019-12-31", "2020-01-01"], toss={"decision": "FIELD first"}
    )
    columns = ("event_date", "event_year", "event_month", "event_day", "toss_decision")
    assert values(flatten.match_headers(raw(content)), *columns) == [
        (datetime.date(2019, 12, 31), 2019, 12, 31, "Field First")
    ]


def test_squad_entries_preserve_team_names_and_duplicates(raw):
    content = document(
        1, players={"St. Mary's XI": ["Ann", "Ann", "null"], "Wrens": "nobody"}
    )
    assert values(flatten.squad_entries(raw(content)), "country", "player_name") == [
        ("St. Mary's XI", None),
        ("St. Mary's XI", "Ann"),
        ("St. Mary's XI", "Ann"),
    ]


def test_extracts_officials_only_from_five_fixed_positions(raw):
    officials = {
        "match_referees": [None, "Late"],
        "tv_umpires": ["Tv", "Late"],
        "umpires": ["One", "Two", "Late"],
    }
    assert values(
        flatten.explode_officials(raw(document(1, officials=officials))),
        "official_name",
        "role",
    ) == [
        ("One", "umpire"),
        ("Tv", "tv"),
        ("Two", "umpire"),
    ]


def test_two_extras_and_two_wickets_explode_to_four_rows(raw):
    wickets = [
        {"player_out": "Ann", "kind": "caught"},
        {"player_out": "Bea", "kind": "run out"},
    ]
    over = [
        ball(extras={"noballs": 1, "byes": 2}, wickets=wickets),
        ball(extras={}, wickets=[]),
    ]
    deliveries_df = flatten.delivery_rows(
        raw(document(1, played=[innings("Larks", over)]))
    )
    assert values(
        deliveries_df,
        "over_no",
        "delivery_no",
        "total",
        "extra_type",
        "extra_runs",
        "player_out",
    ) == [
        (1, 1, 4, "byes", 2, "Ann"),
        (1, 1, 4, "byes", 2, "Bea"),
        (1, 1, 4, "noballs", 1, "Ann"),
        (1, 1, 4, "noballs", 1, "Bea"),
        (1, 2, 1, None, None, None),
    ]


def test_fielders_are_compact_json_with_sorted_keys(raw):
    wicket = {"player_out": "Ann", "fielders": [{"substitute": True, "name": "Zoë"}]}
    over = [ball(wickets=[wicket]), ball(wickets=[{"fielders": None}])]
    deliveries_df = flatten.delivery_rows(
        raw(document(1, played=[innings("Larks", over)]))
    )
    assert values(deliveries_df, "player_out_fielders") == [
        None,
        '[{"name":"Zoë","substitute":true}]',
    ]


def test_innings_numbering_includes_innings_without_deliveries(raw):
    match_innings = [{"team": "Larks"}, "abandoned", innings("Wrens", [], [ball()])]
    deliveries_df = flatten.delivery_rows(raw(document(1, played=match_innings)))
    assert values(
        deliveries_df, "team_name", "innings_no", "over_no", "delivery_no"
    ) == [("Wrens", 3, 2, 1)]


@pytest.mark.parametrize(
    "transform", [flatten.match_headers, flatten.squad_entries, flatten.delivery_rows]
)
def test_flattening_does_not_shuffle(spark, data_dir, transform):
    assert "Exchange" not in get_physical_plan(
        transform(spark.read.parquet(str(data_dir / "sf0.001/match_raw.parquet")))
    )
