"""Tests for the constraint report, using tables with deliberate violations."""

from scorebook.quality.constraints import check_constraints
from scorebook.schemas import (
    DELIVERY_FACT,
    MATCH_CLEAN,
    MATCH_FACT,
    PLAYER_CLEAN,
    PLAYER_DIM,
    TEAM_DIM,
)
from tests.samples import delivery_fact_row, header_row, match_fact_row, squad_rows
from tests.support import append, values


def test_empty_warehouse_reports_all_rules_with_no_violations(spark, warehouse, folder):
    report = check_constraints(spark, folder).collect()
    assert {row.rule for row in report} == {"unique", "reference", "not_null", "width"}
    assert {(row.checked_rows, row.violations) for row in report} == {(0, 0)}
    assert len({row[:3] for row in report}) == len(report)


def test_counts_violations_for_every_constraint_type(spark, warehouse, folder):
    append(
        warehouse,
        MATCH_CLEAN,
        [header_row(1), header_row(1), header_row(1), header_row(None)],
    )
    append(
        warehouse,
        PLAYER_CLEAN,
        squad_rows(1, "Larks", "Ann", None) + squad_rows(2, "Larks", "Ann"),
    )
    append(warehouse, TEAM_DIM, [(1, "Larks"), (2, "Larks"), (2, "Wrens")])
    append(warehouse, PLAYER_DIM, [(1, 1, "Ann"), (2, 2, "Ann"), (3, 9, "Cat")])
    append(
        warehouse,
        MATCH_FACT,
        [match_fact_row(1, total_score_by_team_a=999, overs_played_by_team_b=100)],
    )
    append(
        warehouse,
        DELIVERY_FACT,
        [
            delivery_fact_row(1, batter_id=None),
            delivery_fact_row(2, player_out="x" * 256),
        ],
    )
    assert values(check_constraints(spark, folder).filter("violations > 0")) == [
        ("delivery_fact", "reference", "match_id", 2, 1),
        ("delivery_fact", "width", "player_out", 2, 1),
        ("match_clean", "unique", "match_type_number", 4, 3),
        ("match_fact", "reference", "match_type_id", 1, 1),
        ("match_fact", "reference", "referee_id", 1, 1),
        ("match_fact", "reference", "venue_id", 1, 1),
        ("match_fact", "width", "overs_played_by_team_b", 1, 1),
        ("player_clean", "not_null", "player_name", 3, 1),
        ("player_clean", "reference", "match_type_number", 2, 1),
        ("player_dim", "reference", "team_id", 3, 1),
        ("team_dim", "unique", "team_id", 3, 1),
        ("team_dim", "unique", "team_name", 3, 1),
    ]
