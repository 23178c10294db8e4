"""End-to-end tests from landing files to facts: incremental loads, no-op runs, crash recovery and full refreshes."""

import pytest
from pyspark.errors import StreamingQueryException

from scorebook.plans.refresh import (
    full_refresh,
    incremental_refresh,
    get_match_overview,
    count_table_rows,
)
from scorebook.schemas import (
    CONSTRAINT_REPORT,
    CORE_TABLES,
    DELIVERY_CLEAN,
    DELIVERY_FACT,
    DIMENSIONS,
    VENUE_DIM,
)
from scorebook.sources.table import Table
from scorebook.sources.warehouse import open_warehouse
from tests.samples import document, write_landing_file
from tests.support import append, corrupt_table_files, get_file_mtimes, values

FIRST_BATCH = {
    "stage/1.json": document(1),
    "stage/2.json": document(2, toss={"winner": "Kites", "decision": "bat"}),
    "bucket/tie.json": document(3, outcome={"result": "tie"}),
}

SECOND_BATCH = {
    "stage/4.json": document(
        4,
        ("Kites", "Larks"),
        dates=["2020-02-20"],
        venue="The Quarry",
        match_type="ODI",
    ),
    "stage/5.json": document(5, officials={"match_referees": ["Ren"]}),
    "stage/1-corrected.json": document(1, revision=2, outcome={"winner": "Wrens"}),
    "stage/tie-corrected.json": document(3, revision=2),
    "bucket/copy.json": document(1),
    "bucket/bad.json": "made-up text that is no JSON",
}

EXPECTED_MATCHES = [
    (1, "Larks", "Larks", "Rae", 8, 4, 4),
    (2, "Larks", "Larks", "Rae", 8, 4, 4),
    (4, "Kites", "Kites", "Rae", 8, 4, 4),
    (5, "Larks", "Larks", "Ren", 8, 4, 4),
]

EXPECTED_ROW_COUNTS = {
    "raw": 7,
    "match_clean": 7,
    "player_clean": 28,
    "delivery_clean": 28,
    "date_dim": 11,
    "team_dim": 3,
    "player_dim": 6,
    "venue_dim": 2,
    "match_type_dim": 2,
    "referee_dim": 4,
    "match_fact": 4,
    "delivery_fact": 20,
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the pipeline process."""


@pytest.fixture
def refresh(spark, landing, folder):
    """Return a function that writes a batch of landing files and runs ``job``."""

    def run(batch, day=0, job=incremental_refresh):
        for name, content in batch.items():
            write_landing_file(landing, name, content, day)
        return job(spark, str(landing), folder)

    return run


def assert_complete(warehouse):
    columns = (
        "match_id",
        "team_a",
        "winner",
        "referee_name",
        "score_a",
        "score_b",
        "delivery_rows",
    )
    assert values(get_match_overview(warehouse), *columns) == EXPECTED_MATCHES
    assert dict(count_table_rows(warehouse).collect()) == EXPECTED_ROW_COUNTS


def test_incremental_refresh_matches_full_refresh(spark, refresh, folder):
    assert values(refresh(FIRST_BATCH), "match_id") == [1]
    first_run_mtimes = get_file_mtimes(folder)
    incremental_rows = values(refresh(SECOND_BATCH, day=1))
    assert first_run_mtimes.items() <= get_file_mtimes(folder).items()
    assert_complete(open_warehouse(spark, folder))

    assert values(refresh({}, job=full_refresh)) == incremental_rows
    rebuilt = open_warehouse(spark, folder)
    assert_complete(rebuilt)
    assert values(rebuilt.read(CONSTRAINT_REPORT).filter("violations > 0")) == [
        ("delivery_fact", "reference", "match_id", 20, 4),
        ("match_clean", "unique", "match_type_number", 7, 2),
    ]

    mtimes_before = get_file_mtimes(folder)
    refresh({})
    assert get_file_mtimes(folder) == mtimes_before


def test_incremental_refresh_does_not_read_old_deliveries(spark, refresh, folder):
    refresh(FIRST_BATCH)
    for spec in (DELIVERY_CLEAN, DELIVERY_FACT):
        corrupt_table_files(open_warehouse(spark, folder).table(spec))
    assert values(refresh(SECOND_BATCH, day=1), "match_id", "delivery_rows") == [
        (1, 4),
        (2, 4),
        (4, 4),
        (5, 4),
    ]


def test_refresh_recovers_from_crash_after_each_table_write(
    spark, refresh, folder, monkeypatch
):
    refresh(FIRST_BATCH)
    initial_dimensions = {
        spec: values(open_warehouse(spark, folder).read(spec)) for spec in DIMENSIONS
    }
    original_publish = Table._publish
    crashed_specs = set()

    def publish_and_crash(table, *args):
        original_publish(table, *args)
        if table.spec not in crashed_specs:
            crashed_specs.add(table.spec)
            raise SimulatedCrash

    def try_refresh():
        previous_crash_count = len(crashed_specs)
        try:
            return refresh(SECOND_BATCH, day=1)
        except (SimulatedCrash, StreamingQueryException):
            assert len(crashed_specs) > previous_crash_count
            return None

    monkeypatch.setattr(Table, "_publish", publish_and_crash)
    while try_refresh() is None:
        pass

    assert crashed_specs >= set(CORE_TABLES)
    warehouse = open_warehouse(spark, folder)
    assert_complete(warehouse)
    for spec, members in initial_dimensions.items():
        assert set(members) <= set(values(warehouse.read(spec)))


def test_full_refresh_preserves_manually_entered_attributes(
    spark, refresh, warehouse, folder
):
    append(
        warehouse,
        VENUE_DIM,
        [{"venue_id": 9, "venue_name": "The Meadow", "city": "Exton", "capacity": 900}],
    )
    append(warehouse, VENUE_DIM, [(10, "Misspelt Meadow", "Exton")])
    refresh(FIRST_BATCH, job=full_refresh)
    assert values(
        open_warehouse(spark, folder).read(VENUE_DIM), "venue_name", "capacity"
    ) == [("The Meadow", 900)]
