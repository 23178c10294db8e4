"""Test ratings against exact solutions, forecasts against held-out matches, and identities against ground truth."""

import datetime
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from scorebook.models import expected_sql, forecasts, identity, ratings, styles
from scorebook.schemas import DELIVERY_CLEAN, MATCH_KEY, MATCH_CLEAN
from scorebook.sources.warehouse import create_warehouse, open_warehouse
from tests.samples import (
    delivery_fact_row,
    delivery_row,
    header_row,
    match_fact_row,
    squad_rows,
)
from tests.support import append, query_duckdb, session_settings, values, write_tables


@pytest.fixture(params=["rough", "lopsided"])
def results(request, rough_tables, tmp_path):
    """Provide tables with typical match results, or with an unbeaten team, a chain of wins and an isolated league."""
    if request.param == "rough":
        return rough_tables
    wins = (
        [(1, 2)] * 200
        + [(team, team + 1) for team in range(2, 12)]
        + [(20, 21), (21, 20)]
    )
    rows = [
        match_fact_row(match_id, *teams, date_id=1 + match_id % 2 * 800)
        for match_id, teams in enumerate(wins)
    ]
    return write_tables(tmp_path, stored_match_facts=rows)


def test_team_strengths_match_newton_solution(spark, results):
    matches = query_duckdb(results, expected_sql.DECIDED_MATCHES).to_pandas()
    teams = np.union1d(matches.winner, matches.loser)
    outcomes = 1.0 * np.equal.outer(matches.winner.values, teams) - np.equal.outer(
        matches.loser.values, teams
    )
    design = np.vstack([outcomes, np.eye(len(teams)), -np.eye(len(teams))])
    log_strengths = np.zeros(len(teams))
    for _ in range(50):
        upset_prob = 1 / (1 + np.exp(design @ log_strengths))
        log_strengths += np.linalg.solve(
            design.T * (upset_prob * (1 - upset_prob)) @ design, design.T @ upset_prob
        )

    actual = ratings.team_strength(spark, results).orderBy("team_id").toPandas()
    assert list(actual.team_id) == list(teams)
    assert list(actual.wins) == list((outcomes > 0).sum(axis=0))
    assert list(actual.matches) == list((outcomes != 0).sum(axis=0))
    assert actual.strength.values == pytest.approx(np.exp(log_strengths), rel=0.01)


def test_elo_ratings_match_reference_implementation(spark, results):
    elo, expected = defaultdict(lambda: 1500.0), {}
    for year, matches in (
        query_duckdb(results, expected_sql.DECIDED_MATCHES)
        .to_pandas()
        .groupby("match_year")
    ):
        residuals_by_team = defaultdict(list)
        for winner, loser in zip(matches.winner, matches.loser):
            residual = 1 - 1 / (1 + 10 ** ((elo[loser] - elo[winner]) / 400))
            residuals_by_team[winner].append(residual)
            residuals_by_team[loser].append(-residual)
        for team, residuals in residuals_by_team.items():
            elo[team] += sum(residuals) * (
                32 if len(residuals) <= 25 else 800 / len(residuals)
            )
            expected[team, year] = elo[team]

    actual = ratings.team_elo_ratings(spark, results).collect()
    assert len(actual) == len(expected)
    assert {
        (row.team_id, row.match_year): row.rating for row in actual
    } == pytest.approx(expected, rel=1e-9)


def test_player_ratings_match_ridge_solution(spark, rough_tables):
    balls_faced = query_duckdb(rough_tables, expected_sql.BALLS_FACED).to_pandas()
    design = pd.concat(
        {
            role: pd.get_dummies(balls_faced[f"{role}_id"])
            for role in ("batter", "bowler")
        },
        axis=1,
    )
    matrix = design.to_numpy(float)
    mean = balls_faced.runs.mean()
    effects = np.linalg.solve(
        matrix.T @ matrix + 50 * np.eye(matrix.shape[1]),
        matrix.T @ (balls_faced.runs - mean),
    )

    actual = {
        (row.role, row.player_id): row
        for row in ratings.batter_bowler_ratings(spark, rough_tables).collect()
    }
    assert {
        player: row.balls for player, row in actual.items()
    } == design.sum().to_dict()
    expected = dict(zip(design.columns, mean + effects))
    assert {
        player: row.expected_runs for player, row in actual.items()
    } == pytest.approx(expected, rel=0.01)


@pytest.mark.parametrize(("scale", "bound"), [("sf0.01", 1.0), ("sf0.1", 0.7)])
def test_win_probabilities_beat_base_rate_on_holdout(spark, data_dir, scale, bound):
    cases = query_duckdb(data_dir / scale, expected_sql.CHASE_CASES).to_pandas()
    predictions = forecasts.chase_win_probability(
        spark, str(data_dir / scale)
    ).toPandas()
    holdout = cases[~cases.is_training]
    assert (
        len(predictions)
        == len(holdout)
        == len(predictions.merge(holdout, on=[MATCH_KEY, "over_no", "chaser_won"]))
    )
    assert predictions.win_probability.between(0, 1).all()
    baseline_mse = (
        (holdout.chaser_won - cases[cases.is_training].chaser_won.mean()) ** 2
    ).mean()
    assert (
        (predictions.chaser_won - predictions.win_probability) ** 2
    ).mean() <= bound * baseline_mse


@pytest.mark.parametrize(("scale", "bound"), [("sf0.01", 1.0), ("sf0.1", 0.8)])
def test_forecasts_beat_mean_baseline_on_holdout(spark, data_dir, scale, bound):
    cases = query_duckdb(data_dir / scale, expected_sql.HALFWAY_CASES).to_pandas()
    training = cases[cases.is_training]
    holdout = cases[~cases.is_training]
    predictions = forecasts.innings_total_forecast(
        spark, str(data_dir / scale)
    ).toPandas()
    joined = predictions.merge(holdout, on=[MATCH_KEY, "halfway_score", "final_score"])
    assert len(predictions) == len(holdout) == len(joined)
    assert (joined.forecast >= joined.halfway_score).all()
    baseline = joined.overs.map(training.groupby("overs").final_score.mean()).fillna(
        training.final_score.mean()
    )
    assert np.linalg.norm(
        joined.forecast - joined.final_score
    ) <= bound * np.linalg.norm(baseline - joined.final_score)


def two_over_match(match_number, last_ball_runs, winner):
    """Build the header and deliveries of a two-over match for inference, given each team's last-ball runs."""
    header = header_row(
        match_number, event_date=datetime.date(2023, 5, 1), overs="2", winner=winner
    )
    rows = [
        delivery_row(
            match_number,
            innings_no=innings_no,
            team_name=team,
            over_no=over_no,
            total=total,
        )
        for innings_no, team in ((1, "Larks"), (2, "Wrens"))
        for over_no, total in ((1, 6), (2, last_ball_runs[team]))
    ]
    return header, rows


def test_stored_models_score_new_matches_without_data_leakage(
    spark, rough_tables, folder
):
    warehouse = create_warehouse(spark, folder, imports=rough_tables)
    forecasts.chase_win_probability(spark, folder)
    forecasts.innings_total_forecast(spark, folder)
    for header, rows in (
        two_over_match(1, {"Larks": 4, "Wrens": 0}, "Larks"),
        two_over_match(2, {"Larks": 4, "Wrens": 6}, "Wrens"),
        two_over_match(3, {"Larks": 30, "Wrens": 0}, "Larks"),
    ):
        append(warehouse, MATCH_CLEAN, [header])
        append(warehouse, DELIVERY_CLEAN, rows)

    reopened = open_warehouse(spark, folder)
    win_probs = dict(
        values(
            forecasts.score_chases(reopened, forecasts.build_chase_features(reopened)),
            MATCH_KEY,
            "win_probability",
        )
    )
    totals = dict(
        values(
            forecasts.score_innings(
                reopened, forecasts.build_halfway_features(reopened)
            ),
            MATCH_KEY,
            "forecast",
        )
    )
    assert win_probs[1] == win_probs[2] > win_probs[3]
    assert totals[1] == totals[3] > 6


def test_forecasts_without_training_matches(spark, tmp_path):
    header, rows = two_over_match(1, {"Larks": 4, "Wrens": 0}, "Larks")
    tables = write_tables(tmp_path, match_details=[header], deliveries=rows)
    assert values(forecasts.chase_win_probability(spark, tables)) == [
        (1, 1, False, 0.5)
    ]
    assert values(forecasts.innings_total_forecast(spark, tables)) == [(1, 6, 10, 12.0)]


def test_style_clusters_are_compact_ordered_and_independent_of_partitioning(
    spark, rough_tables
):
    actual = styles.batter_styles(spark, rough_tables).orderBy("batter_id").toPandas()
    expected_shares = query_duckdb(
        rough_tables, f"{expected_sql.BATTER_SHARES} ORDER BY batter_id"
    ).to_pandas()
    pd.testing.assert_frame_equal(actual.drop(columns="style"), expected_shares)

    z_scores = actual[list(styles.SHARES)].apply(
        lambda share: (share - share.mean()) / share.std(ddof=0)
    )
    residuals = z_scores - z_scores.groupby(actual["style"]).transform("mean")
    assert (residuals.values**2).sum() <= 0.45 * (z_scores.values**2).sum()
    assert list(actual.groupby("style").six_share.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
    ]

    overrides = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, overrides):
        pd.testing.assert_frame_equal(
            styles.batter_styles(spark, rough_tables).orderBy("batter_id").toPandas(),
            actual,
        )


def test_batters_with_equal_shares_get_same_style(spark, tmp_path):
    batter_runs = {1: [0] * 60, 2: [0] * 90, 3: [0, 6] * 30, 4: [6] * 59}
    rows = [
        delivery_fact_row(1, batter_id=batter, runs=runs)
        for batter, balls in batter_runs.items()
        for runs in balls
    ]
    styles_df = styles.batter_styles(
        spark, write_tables(tmp_path, stored_delivery_facts=rows)
    )
    assert values(styles_df, "batter_id", "style") == [(1, 1), (2, 1), (3, 2)]


def test_identity_resolution_distinguishes_same_name_players_from_multi_team_players(
    spark, tmp_path
):
    core_players = ("Ann", "Bea", "Cat")
    lineups = [
        ("Larks", "club", "female", (2015, 2016, 2020), (*core_players, "Twin")),
        ("LARKS", "club", "female", (2017,), core_players),
        ("Exland", "international", "female", (2018, 2019), ("Ann", "Dot", "Eve")),
        ("Wrens", "club", "female", (2016, 2021), ("Twin", "Fay", "Gia")),
        ("Kites", "club", "female", (2022, 2023), ("Fay", "Hal", "Ida")),
        ("Rooks", "club", "male", (2024,), ("Hal",)),
    ]
    headers, squads = [], []
    for team, level, gender, years, names in lineups:
        for year in years:
            match_number = len(headers)
            headers.append(
                header_row(
                    match_number,
                    event_date=datetime.date(year, 6, 1),
                    team_type=level,
                    gender=gender,
                )
            )
            squads += squad_rows(match_number, team, *names)
    squads += squad_rows(99, "Without Header", "Jo")

    tables = write_tables(tmp_path, match_details=headers, match_players=squads * 2)
    rows = identity.player_identity_resolution(spark, tables).collect()
    assert len(rows) == len({(row["player_name"], row["country"]) for row in squads})
    teams_by_person = defaultdict(set)
    for row in rows:
        teams_by_person[row.player_name, row.person_key].add(row.team_name)
    assert sorted(
        (name, sorted(teams))
        for (name, _), teams in teams_by_person.items()
        if len(teams) > 1
    ) == [
        ("Ann", ["Exland", "LARKS", "Larks"]),
        ("Bea", ["LARKS", "Larks"]),
        ("Cat", ["LARKS", "Larks"]),
        ("Fay", ["Kites", "Wrens"]),
    ]


def test_all_four_styles_are_assigned_when_most_batters_are_similar(spark, tmp_path):
    profiles = [
        [0] * (300 + extra_dots) + [4] * 50 + [1] * 300 for extra_dots in range(5)
    ] + [[6] * 60]
    rows = [
        delivery_fact_row(1, batter_id=batter, runs=runs)
        for batter in range(120)
        for runs in profiles[batter % 6]
    ]
    styles_df = styles.batter_styles(
        spark, write_tables(tmp_path, stored_delivery_facts=rows)
    )
    assert values(styles_df.select("style").distinct()) == [1, 2, 3, 4]
    assert values(styles_df.where("style = 4").select("six_share").distinct()) == [1.0]


@pytest.mark.parametrize("clashing_year", [2018, 2020])
def test_identity_resolution_checks_conflicts_against_all_merged_careers(
    spark, tmp_path, clashing_year
):
    careers = [
        ("A", "club", (2015, clashing_year, 2024)),
        ("B", "international", (2016, 2017)),
        ("C", "club", (2018, 2019)),
    ]
    headers, squads = [], []
    for team, level, years in careers:
        for year in years:
            headers.append(
                header_row(
                    len(headers),
                    event_date=datetime.date(year, 6, 1),
                    team_type=level,
                    gender="male",
                )
            )
            squads += squad_rows(len(squads), team, "Sam")
    identities_df = identity.player_identity_resolution(
        spark, write_tables(tmp_path, match_details=headers, match_players=squads)
    )
    assert values(identities_df, "team_name", "person_key") == [
        ("A", "Sam #1"),
        ("B", "Sam #1"),
        ("C", "Sam #2"),
    ]
