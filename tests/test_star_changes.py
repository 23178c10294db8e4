"""Tests for corrections and surrogate key reassignment, which update several star schema tables together."""

import pytest

from scorebook.plans.corrections import star_correction
from scorebook.plans.rekey import star_rekey
from scorebook.reports.star import dashboard_extract
from scorebook.schemas import (
    CORRECTIONS,
    DELIVERY_FACT,
    MATCH_FACT,
    MATCH_TYPE_DIM,
    PLAYER_DIM,
    REFEREE_DIM,
    REVISIONS,
    TEAM_DIM,
    VENUE_DIM,
)
from scorebook.sources.folders import Folder
from scorebook.sources.table import ConcurrentWriteError
from tests.samples import delivery_fact_row, document, match_fact_row, raw_row
from tests.support import append, get_file_mtimes, values


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


@pytest.fixture(autouse=True)
def star(warehouse):
    """Seed three Wrens (1) vs Larks (2) matches and deliveries for a fourth. Team 9 has no dimension row."""
    append(warehouse, TEAM_DIM, [(1, "Wrens"), (2, "Larks")])
    append(
        warehouse,
        PLAYER_DIM,
        [(1, 1, "Bea"), (2, 1, "Ann"), (3, 2, "Cat"), (7, 9, "Abe")],
    )
    append(
        warehouse,
        VENUE_DIM,
        [(1, "The Meadow", "Exton", "Exshire"), (5, "Abbey Field", "Exton")],
    )
    append(warehouse, MATCH_TYPE_DIM, [(1, "T20")])
    append(warehouse, REFEREE_DIM, [(4, "Rae")])
    append(
        warehouse,
        MATCH_FACT,
        [match_fact_row(1), match_fact_row(2), match_fact_row(3, referee_id=4)],
    )
    append(
        warehouse,
        DELIVERY_FACT,
        [delivery_fact_row(match_id) for match_id in (1, 2, 3, 3, 4)],
    )


@pytest.fixture
def corrections(warehouse):
    append(warehouse, REVISIONS, [(3, 2)])
    documents = [
        document(1, ("Kites", "Larks"), revision=3),
        document(1, revision=2),
        document(2, revision="2", outcome={"result": "tie"}),
        document(3, revision=2),
        document(4, revision=2),
        document(5, revision=2),
    ]
    append(
        warehouse,
        CORRECTIONS,
        [raw_row(content, f"{day}.json", day) for day, content in enumerate(documents)]
        * 2,
    )


EXPECTED_CORRECTED_ROWS = [
    (1, 3, True, "Kites", 8, 4, 12),
    (2, 2, False, None, None, 4, 12),
    (3, 2, True, "Wrens", None, 2, 2),
    (4, 2, True, "Larks", 8, 4, 12),
]
RESULT_COLUMNS = (
    "match_id",
    "revision",
    "in_match_fact",
    "team_a",
    "score_a",
    "delivery_rows",
    "delivery_runs",
)


def crash_before_rename(monkeypatch, spec):
    original_rename = Folder.rename_to

    def failing_rename(source, target):
        if f"/star/{spec.name}/" in target.path:
            raise SimulatedCrash
        return original_rename(source, target)

    monkeypatch.setattr(Folder, "rename_to", failing_rename)


def test_correction_applies_higher_revisions_idempotently(
    spark, warehouse, folder, corrections
):
    result_df = star_correction(spark, folder)
    assert values(result_df, *RESULT_COLUMNS) == EXPECTED_CORRECTED_ROWS and values(
        result_df.filter("corrected"), "match_id"
    ) == [1, 2, 4]
    assert values(warehouse.read(TEAM_DIM)) == [
        (1, "Wrens"),
        (2, "Larks"),
        (3, "Kites"),
    ]
    assert values(warehouse.read(REVISIONS)) == [(1, 3), (2, 2), (3, 2), (4, 2)]

    mtimes_before = get_file_mtimes(folder)
    rerun_df = star_correction(spark, folder)
    assert (
        values(rerun_df.filter("not corrected"), *RESULT_COLUMNS)
        == EXPECTED_CORRECTED_ROWS
    )
    assert get_file_mtimes(folder) == mtimes_before


def test_correction_recovers_from_crash_between_fact_table_commits(
    spark, folder, corrections, monkeypatch
):
    crash_before_rename(monkeypatch, DELIVERY_FACT)
    with pytest.raises(SimulatedCrash):
        star_correction(spark, folder)
    monkeypatch.undo()
    assert (
        values(star_correction(spark, folder), *RESULT_COLUMNS)
        == EXPECTED_CORRECTED_ROWS
    )


def test_rekey_assigns_keys_in_name_order_and_preserves_relationships(
    spark, warehouse, folder
):
    extract_before = values(dashboard_extract(spark, folder))
    assert values(star_rekey(spark, folder)) == [
        ("stored_match_types", 1, 1, 3, 0),
        ("stored_players", 1, 3, 0, 5),
        ("stored_players", 2, 2, 0, 5),
        ("stored_players", 3, 1, 0, 5),
        ("stored_players", 7, 4, 0, 0),
        ("stored_referees", 4, 1, 1, 0),
        ("stored_teams", 1, 2, 9, 5),
        ("stored_teams", 2, 1, 3, 0),
        ("stored_venues", 1, 2, 3, 0),
        ("stored_venues", 5, 1, 0, 0),
    ]
    assert values(dashboard_extract(spark, folder)) == extract_before
    assert values(warehouse.read(PLAYER_DIM)) == [
        (1, 1, "Cat"),
        (2, 2, "Ann"),
        (3, 2, "Bea"),
        (4, 0, "Abe"),
    ]
    assert values(warehouse.read(MATCH_FACT), "referee_id") == [0, 0, 1]
    assert values(warehouse.read(VENUE_DIM), "venue_id", "state") == [
        (1, None),
        (2, "Exshire"),
    ]


def test_readers_see_consistent_keys_after_rekey_crash(spark, folder, monkeypatch):
    extract_before = values(dashboard_extract(spark, folder))
    crash_before_rename(monkeypatch, MATCH_FACT)
    with pytest.raises(SimulatedCrash):
        star_rekey(spark, folder)
    monkeypatch.undo()
    assert values(dashboard_extract(spark, folder)) == extract_before
    assert star_rekey(spark, folder).filter("old_id != new_id").isEmpty()


def test_multi_table_replace_aborts_on_concurrent_write(warehouse):
    stale_versions = warehouse.versions(TEAM_DIM, MATCH_FACT)
    append(warehouse, MATCH_FACT, [match_fact_row(9)])
    with pytest.raises(ConcurrentWriteError):
        warehouse.replace_together(
            {spec: warehouse.read(spec).limit(0) for spec in stale_versions},
            stale_versions,
        )
    assert (
        warehouse.finish_changes().read(TEAM_DIM).count(),
        warehouse.read(MATCH_FACT).count(),
    ) == (2, 4)
