"""Tests for streaming consumers and live tables across incremental runs, replays and rebuilds."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException

from scorebook.plans.clean import rebuild_clean
from scorebook.schemas import (
    DELIVERY_CLEAN,
    DELIVERY_FACT,
    MART_LAYER,
    MATCH_KEY,
    MATCH_CLEAN,
    MATCH_FACT,
    PLAYER_CLEAN,
    RAW,
    VENUE_DIM,
    TableSpec,
)
from scorebook.streaming import live
from scorebook.streaming.consumers import process_backlog
from scorebook.streaming.live_table import LiveTable
from scorebook.streaming.scores import stream_match_scores
from tests.samples import (
    delivery_fact_row,
    delivery_row,
    document,
    header_row,
    write_landing_file,
    match_fact_row,
    raw_row,
)
from tests.support import append, get_file_mtimes, delete_last_commit, create_df, values


def add_documents(warehouse, *match_numbers):
    append(
        warehouse,
        RAW,
        [raw_row(document(number), f"{number}.json") for number in match_numbers],
    )


def test_consumers_independently_process_each_row_exactly_once(warehouse, folder):
    add_documents(warehouse, 1)
    process_backlog(warehouse)
    add_documents(warehouse, 2, None)
    process_backlog(warehouse, [MATCH_CLEAN, PLAYER_CLEAN])
    assert values(warehouse.read(MATCH_CLEAN), MATCH_KEY) == [None, 1, 2]
    assert values(warehouse.read(DELIVERY_CLEAN), MATCH_KEY) == [1] * 4

    process_backlog(warehouse)
    for spec in (PLAYER_CLEAN, DELIVERY_CLEAN):
        assert values(warehouse.read(spec), MATCH_KEY) == [1] * 4 + [2] * 4
        assert values(warehouse.table(spec).set_aside(), MATCH_KEY) == [None] * 4

    mtimes_before = get_file_mtimes(folder)
    process_backlog(warehouse)
    delete_last_commit(folder)
    process_backlog(warehouse)
    assert get_file_mtimes(folder) == mtimes_before


def test_consumer_resumes_after_rebuild(warehouse):
    add_documents(warehouse, 1)
    process_backlog(warehouse, [MATCH_CLEAN])
    add_documents(warehouse, 2)
    rebuild_clean(warehouse, MATCH_CLEAN)
    add_documents(warehouse, 3)
    process_backlog(warehouse, [MATCH_CLEAN])
    assert values(warehouse.read(MATCH_CLEAN), MATCH_KEY) == [1, 2, 3]


def test_upsert_ignores_late_arriving_older_revision(spark, warehouse, folder):
    def run_upsert():
        return values(
            live.match_revision_upsert(spark, folder),
            MATCH_KEY,
            "revision",
            "venue",
            "batter_runs",
        )

    append(
        warehouse,
        RAW,
        [
            raw_row(document(1, revision=2, venue="New")),
            raw_row(document(2, venue="Old"), "b.json"),
        ],
    )
    assert run_upsert() == [(1, 2, "New", 11), (2, 1, "Old", 11)]
    late_docs = [
        document(1, venue="Old"),
        document(2, revision=2, venue="New", played=[]),
    ]
    append(
        warehouse,
        RAW,
        [
            raw_row(content, f"late-{day}.json", day)
            for day, content in enumerate(late_docs, 1)
        ],
    )
    assert run_upsert() == [(1, 2, "New", 11), (2, 2, "New", 0)]
    delete_last_commit(folder)
    assert run_upsert() == [(1, 2, "New", 11), (2, 2, "New", 0)]


def test_boundary_counts_accumulate_across_batches_and_replay_is_idempotent(
    spark, warehouse, folder
):
    def run_stream():
        return values(
            live.stream_venue_sixes(spark, folder),
            "venue_name",
            "delivery_rows",
            "fours",
            "sixes",
        )

    append(
        warehouse, VENUE_DIM, [(1, "The Meadow", "Exton"), (2, "The Quarry", "Exton")]
    )
    append(warehouse, MATCH_FACT, [match_fact_row(1), match_fact_row(2, venue_id=2)])
    append(
        warehouse,
        DELIVERY_FACT,
        [delivery_fact_row(match_id, runs=6) for match_id in (1, 1, 2, 99)],
    )
    assert run_stream() == [("The Meadow", 2, 0, 2), ("The Quarry", 1, 0, 1)]

    append(warehouse, MATCH_FACT, [match_fact_row(3), match_fact_row(4)])
    append(
        warehouse,
        DELIVERY_FACT,
        [delivery_fact_row(3, runs=4), delivery_fact_row(4, runs=None)],
    )
    assert run_stream() == [("The Meadow", 4, 1, 2), ("The Quarry", 1, 0, 1)]
    delete_last_commit(folder)
    assert run_stream() == [("The Meadow", 4, 1, 2), ("The Quarry", 1, 0, 1)]


def test_stream_fails_when_source_is_replaced_and_recomputes_on_restart(
    spark, warehouse, folder
):
    append(warehouse, VENUE_DIM, [(1, "The Meadow", "Exton")])
    append(warehouse, MATCH_FACT, [match_fact_row(1)])
    deliveries_df = append(warehouse, DELIVERY_FACT, [delivery_fact_row(1)])
    query = live.start_venue_boundaries(warehouse, "1 second")
    try:
        query.processAllAvailable()
        warehouse.table(DELIVERY_FACT).replace(deliveries_df)
        with pytest.raises(StreamingQueryException, match="has been replaced"):
            query.awaitTermination(60)
    finally:
        query.stop()
    assert values(live.stream_venue_sixes(spark, folder), "delivery_rows") == [1]


def test_late_file_is_counted_in_its_event_time_week(spark, landing, folder):
    def run_stream():
        arrivals_df = live.stream_weekly_arrivals(spark, str(landing), folder)
        return values(arrivals_df, "week_start", "files", "malformed_files")

    sunday, monday = 4, 5
    write_landing_file(landing, "stage/a.json", document(1), day=sunday)
    write_landing_file(landing, "stage/b.json", document(2), day=monday + 700)
    assert run_stream() == [
        (datetime.date(2019, 12, 30), 1, 0),
        (datetime.date(2021, 12, 6), 1, 0),
    ]
    write_landing_file(
        landing, "stage/c.json", "made-up text that is no JSON", day=sunday
    )
    assert run_stream() == [
        (datetime.date(2019, 12, 30), 2, 1),
        (datetime.date(2021, 12, 6), 1, 0),
    ]


def test_match_scores_join_late_rows_from_either_side_and_deduplicate(
    spark, warehouse, folder
):
    def run_stream():
        return values(
            stream_match_scores(spark, folder),
            MATCH_KEY,
            "first_team_runs",
            "second_team_runs",
            "delivery_rows",
        )

    append(warehouse, MATCH_CLEAN, [header_row(1)])
    append(warehouse, DELIVERY_CLEAN, [delivery_row(2, runs=4)])
    assert run_stream() == []

    append(warehouse, MATCH_CLEAN, [header_row(2), header_row(2), header_row(1)])
    append(warehouse, DELIVERY_CLEAN, [delivery_row(1), delivery_row(1)])
    assert run_stream() == [(1, 1, 0, 1), (2, 4, 0, 1)]

    next_batch = [
        delivery_row(1),
        delivery_row(1, 2, extra_runs=2),
        delivery_row(2, team_name="Wrens", runs=6),
    ]
    append(warehouse, DELIVERY_CLEAN, next_batch)
    assert run_stream() == [(1, 4, 0, 2), (2, 4, 6, 2)]
    delete_last_commit(folder)
    assert run_stream() == [(1, 4, 0, 2), (2, 4, 6, 2)]


def test_live_table_periodically_compacts_change_batches(spark, warehouse):
    spec = TableSpec(
        "tallies", MART_LAYER, {"name": "string", "tally": "int"}, key=("name",)
    )
    table = LiveTable(warehouse, spec, max_change_batches=2)
    for epoch, changes in enumerate(
        [[("a", 0), ("b", 0)], [("a", 1)], [("c", 2)], [("a", 3)]]
    ):
        table.upsert(create_df(spark, spec.columns, changes), epoch)
    assert values(table.read()) == [("a", 3), ("b", 0), ("c", 2)]
    assert warehouse.read(spec).count() == 4


def test_sixes_are_counted_once_when_match_fact_arrives_late(spark, warehouse, folder):
    def run_stream():
        return values(live.stream_venue_sixes(spark, folder), "sixes")

    append(warehouse, VENUE_DIM, [(1, "The Meadow", "Exton")])
    for _ in range(2):
        append(warehouse, DELIVERY_FACT, [delivery_fact_row(1, runs=6)])
        assert run_stream() == []
    matches_df = append(warehouse, MATCH_FACT, [match_fact_row(1)])
    assert run_stream() == [2]
    delete_last_commit(folder)
    warehouse.table(MATCH_FACT).replace(matches_df)
    assert run_stream() == [2]


def test_consumer_processes_backlog_in_size_limited_batches(warehouse, monkeypatch):
    monkeypatch.setattr("scorebook.sources.table.PORTION_BYTES", 1)
    add_documents(warehouse, 1)
    add_documents(warehouse, 2)
    process_backlog(warehouse, [MATCH_CLEAN])
    assert values(
        warehouse.table(MATCH_CLEAN).read(numbered=True), MATCH_KEY, "batch"
    ) == [(1, 1), (2, 2)]
