"""Test building dimension and fact tables from small clean-layer tables."""

import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from scorebook.operators.facts import build_delivery_fact
from scorebook.plans import dimensions, facts
from scorebook.plans.refresh import get_match_overview
from scorebook.plans.star import WAITING_MATCHES, star_increment, update_star
from scorebook.schemas import (
    ALL_MATCHES,
    DATE_DIM,
    DELIVERY_CLEAN,
    DELIVERY_FACT,
    MATCH_CLEAN,
    MATCH_FACT,
    MATCH_TYPE_DIM,
    PLAYER_CLEAN,
    PLAYER_DIM,
    RAW,
    REFEREE_DIM,
    TEAM_DIM,
    TOO_WIDE_MEASURES,
    VENUE_DIM,
)
from scorebook.sources.table import ConcurrentWriteError, Table
from tests.samples import (
    delivery_fact_row,
    delivery_row,
    document,
    header_row,
    match_fact_row,
    raw_row,
    squad_rows,
)
from tests.support import append, get_file_mtimes, create_df, values

SQUADS = squad_rows(1, "Larks", "Ann", "Bea") + squad_rows(1, "Wrens", "Cat")


@pytest.fixture
def stored_dimensions(warehouse):
    """Seed dimensions with surrogate key gaps, a manually enriched venue and a player named Ann in both teams."""
    append(warehouse, TEAM_DIM, [(7, "Larks"), (3, "Wrens")])
    append(
        warehouse,
        PLAYER_DIM,
        [(10, 7, "Ann"), (11, 7, "Bea"), (20, 3, "Cat"), (21, 3, "Ann")],
    )
    append(
        warehouse,
        VENUE_DIM,
        [{"venue_id": 5, "venue_name": "The Meadow", "city": "Exton", "capacity": 900}],
    )
    append(warehouse, MATCH_TYPE_DIM, [(2, "T20")])
    append(warehouse, REFEREE_DIM, [(4, "Rae")])


def test_date_dim_accepts_explicit_range(spark, warehouse, folder):
    dates_df = dimensions.date_dim(
        spark, folder, datetime.date(2020, 2, 28), datetime.date(2020, 3, 2)
    )
    assert values(
        dates_df, "date_id", "dayofyear", "dayofweek", "dayofweekname", "isweekend"
    ) == [
        (1, 59, 6, "Fri", False),
        (2, 60, 7, "Sat", True),
        (3, 61, 1, "Sun", True),
        (4, 62, 2, "Mon", False),
    ]


def test_date_dim_extends_both_ways_preserving_keys_and_skipping_unknown_key(
    spark, warehouse
):
    for days in ([10], [8, 12]):
        dates_df = create_df(
            spark,
            {"event_date": "date"},
            [(datetime.date(2020, 1, day),) for day in days],
        )
        dimensions.extend_date_dim(warehouse, dates_df)
    assert values(warehouse.read(DATE_DIM), "date_id", "day") == [
        (-2, 8),
        (0, 9),
        (1, 10),
        (2, 11),
        (3, 12),
    ]


def test_existing_venues_keep_keys_and_attributes(
    spark, warehouse, folder, stored_dimensions
):
    append(
        warehouse,
        MATCH_CLEAN,
        [header_row(1), header_row(2, city=None), header_row(3, city="NA")],
    )
    assert values(dimensions.venue_dim_increment(spark, folder)) == [
        (6, "The Meadow", "NA")
    ]
    assert values(dimensions.venue_dim_increment(spark, folder)) == []
    dimensions.venue_dim(spark, folder)
    assert values(warehouse.read(VENUE_DIM), "venue_id", "city", "capacity") == [
        (5, "Exton", 900),
        (6, "NA", None),
    ]


def test_match_fact_uses_first_document_and_excludes_incomplete_matches(
    spark, warehouse, folder
):
    corrected_header = header_row(1, "corrected.json", day=1, winner="Wrens")
    excluded_headers = [
        header_row(3, winner="NA"),
        header_row(4, city=None),
        header_row(5),
    ]
    append(
        warehouse,
        MATCH_CLEAN,
        [corrected_header, header_row(1), header_row(2), *excluded_headers],
    )
    rows = [
        *[delivery_row(1, runs=998, extras=2, extra_runs=2)] * 2,
        delivery_row(1, team_name="Wrens", over_no=3, player_out="Cat"),
        delivery_row(1, 1, "corrected.json", day=1),
        *(delivery_row(match_number) for match_number in (2, 3, 4)),
    ]
    append(warehouse, DELIVERY_CLEAN, rows)

    measures = (
        "total_score_by_team_a",
        "total_score_by_team_b",
        "overs_played_by_team_b",
        "wicket_lost_by_team_b",
    )
    # Match 2 has deliveries for only one team and no extras to sum, so that team's total is null.
    assert values(facts.match_fact(spark, folder), "match_id", "winner", *measures) == [
        (1, "Larks", 1000, 1, 3, 1),
        (2, "Larks", None, 0, 0, 0),
    ]
    assert values(warehouse.read(TOO_WIDE_MEASURES)) == [
        (1, "total_score_by_team_a", 1000, 3)
    ]


def test_duplicate_player_names_fan_out_deliveries_unless_joined_by_squad(
    spark, warehouse, folder, stored_dimensions
):
    append(warehouse, MATCH_CLEAN, [header_row(1)])
    append(
        warehouse,
        DELIVERY_CLEAN,
        [delivery_row(1), delivery_row(1, 2, bowler="Stranger")],
    )
    keys = ("bowler_id", "batter_id", "non_striker_id")
    assert values(facts.delivery_fact_increment(spark, folder), *keys) == [
        (20, 10, 11),
        (20, 21, 11),
    ]
    assert values(facts.delivery_fact_by_squad(spark, folder), *keys) == [
        (-1, 10, 11),
        (20, 10, 11),
    ]


def test_incremental_fact_loads_skip_existing_matches_and_are_idempotent(
    spark, warehouse, folder, stored_dimensions
):
    append(warehouse, MATCH_FACT, [match_fact_row(1)])
    append(warehouse, DELIVERY_FACT, [delivery_fact_row(2)])
    append(warehouse, MATCH_CLEAN, [header_row(1), header_row(2)])
    append(
        warehouse,
        DELIVERY_CLEAN,
        [delivery_row(match_number, batter="Bea") for match_number in (1, 2)],
    )
    dimensions.date_dim(spark, folder)
    for added_matches, added_deliveries in (([2], [1]), ([], [])):
        assert (
            values(facts.match_fact_increment(spark, folder), "match_id")
            == added_matches
        )
        assert (
            values(facts.delivery_fact_increment(spark, folder), "match_id")
            == added_deliveries
        )


def test_delivery_counts_reflect_appends_and_overwrites(warehouse):
    first_batch_df = append(warehouse, DELIVERY_FACT, [delivery_fact_row(1)] * 2)
    assert values(facts.delivery_counts(warehouse)) == [(1, 2)]
    append(warehouse, DELIVERY_FACT, [delivery_fact_row(2)])
    assert values(facts.delivery_counts(warehouse)) == [(1, 2), (2, 1)]
    warehouse.table(DELIVERY_FACT).replace(first_batch_df)
    assert values(facts.delivery_counts(warehouse)) == [(1, 2)]


def test_document_reloaded_in_later_batch_is_counted_once(spark, warehouse, folder):
    append(warehouse, MATCH_CLEAN, [header_row(1)])
    for _ in range(2):
        append(warehouse, DELIVERY_CLEAN, [delivery_row(1), delivery_row(1, 2)])
        facts.delivery_tallies(warehouse)
    assert values(facts.match_fact(spark, folder), "bowls_played_by_team_a") == [2]


def test_referee_backfill_updates_only_resolvable_placeholders(
    spark, warehouse, folder, stored_dimensions
):
    existing_rows = [
        match_fact_row(1, referee_id=0),
        match_fact_row(2, referee_id=0),
        match_fact_row(3, referee_id=4),
    ]
    original_df = append(warehouse, MATCH_FACT, existing_rows)
    append(
        warehouse, MATCH_CLEAN, [header_row(1), header_row(2, match_referee="Stranger")]
    )
    assert values(facts.match_fact_referee_backfill(spark, folder)) == [
        (1, 4, True),
        (2, 0, False),
    ]
    assert values(warehouse.read(MATCH_FACT), "match_id", "referee_id") == [
        (1, 4),
        (2, 0),
        (3, 4),
    ]
    assert values(warehouse.read(MATCH_FACT).drop("referee_id")) == values(
        original_df.drop("referee_id")
    )
    assert values(facts.match_fact_referee_backfill(spark, folder)) == [(2, 0, False)]


def test_rows_with_unresolved_keys_are_deferred_to_later_run(spark, warehouse, folder):
    def run_increment():
        return values(
            star_increment(spark, folder), "match_id", "in_match_fact", "delivery_rows"
        )

    # The Kites win the toss in match 2 and bat in match 3, but no header lists them as a team yet.
    append(warehouse, MATCH_CLEAN, [header_row(1), header_row(2, toss_winner="Kites")])
    append(warehouse, PLAYER_CLEAN, SQUADS + squad_rows(3, "Kites", "Kim"))
    kites_delivery = delivery_row(3, team_name="Kites", batter="Kim")
    append(
        warehouse, DELIVERY_CLEAN, [delivery_row(1), delivery_row(2), kites_delivery]
    )
    assert run_increment() == [(1, True, 1), (2, False, 1)]

    append(warehouse, MATCH_CLEAN, [header_row(3, second_team="Kites")])
    append(warehouse, DELIVERY_CLEAN, [delivery_row(4)])
    assert run_increment() == [(2, True, 0), (3, True, 1), (4, False, 1)]

    append(warehouse, MATCH_CLEAN, [header_row(4)])
    assert run_increment() == [(4, True, 0)]

    mtimes_before = get_file_mtimes(folder)
    assert run_increment() == []
    assert get_file_mtimes(folder) == mtimes_before


def test_concurrent_update_fails_without_duplicating_rows(warehouse, monkeypatch):
    append(warehouse, MATCH_CLEAN, [header_row(1)])
    append(warehouse, PLAYER_CLEAN, SQUADS)
    append(warehouse, DELIVERY_CLEAN, [delivery_row(1)])
    original_append = Table.append

    def append_after_concurrent_update(table, *args, **kwargs):
        if table.spec is MATCH_FACT:
            monkeypatch.undo()
            update_star(warehouse)
        return original_append(table, *args, **kwargs)

    monkeypatch.setattr(Table, "append", append_after_concurrent_update)
    with pytest.raises(ConcurrentWriteError):
        update_star(warehouse)
    assert (
        warehouse.read(MATCH_FACT).count() == warehouse.read(DELIVERY_FACT).count() == 1
    )


@pytest.mark.parametrize(
    "job", [facts.match_fact, facts.match_fact_increment, star_increment]
)
def test_document_split_across_batches_is_fully_counted(
    spark, warehouse, folder, stored_dimensions, job
):
    for batch in ({1: [1], 2: [1, 2]}, {1: [2], 2: [2, 3, 4]}):
        append(
            warehouse,
            DELIVERY_CLEAN,
            [delivery_row(match, ball) for match in batch for ball in batch[match]],
        )
        facts.delivery_tallies(warehouse)
    append(warehouse, MATCH_CLEAN, [header_row(1), header_row(2)])
    dimensions.date_dim(spark, folder)
    job(spark, folder)
    assert values(warehouse.read(MATCH_FACT), "match_id", "bowls_played_by_team_a") == [
        (1, 2),
        (2, 4),
    ]


def test_team_and_date_dim_rebuilds_restart_keys_at_one_and_remap_facts(
    spark, warehouse, folder
):
    append(warehouse, MATCH_CLEAN, [header_row(1)])
    append(warehouse, PLAYER_CLEAN, SQUADS)
    append(warehouse, DELIVERY_CLEAN, [delivery_row(1)])
    update_star(warehouse)
    earlier_header = header_row(
        2, first_team="Auks", event_date=datetime.date(2020, 2, 28)
    )
    append(warehouse, MATCH_CLEAN, [earlier_header, header_row(3, event_date=None)])
    overview_before = values(get_match_overview(warehouse))
    assert values(facts.match_fact_all_matches(spark, folder), "date_id") == [-2, -1, 1]

    assert values(dimensions.team_dim(spark, folder)) == [
        (1, "Auks"),
        (2, "Larks"),
        (3, "Wrens"),
    ]
    assert values(dimensions.date_dim(spark, folder), "date_id", "day") == [
        (1, 28),
        (2, 29),
        (3, 1),
    ]
    assert values(get_match_overview(warehouse)) == overview_before
    assert values(warehouse.read(PLAYER_DIM), "team_id", "player_name") == [
        (2, "Ann"),
        (2, "Bea"),
        (3, "Cat"),
    ]
    assert values(warehouse.read(DELIVERY_FACT), "team_id") == [2]
    actual = values(warehouse.read(ALL_MATCHES), "match_id", "date_id", "team_a_id")
    assert actual == [(1, 3, 2), (2, 1, -1), (3, -1, 2)]


def test_ties_and_incomplete_headers_are_recorded_once_and_superseded_by_earlier_document(
    spark, warehouse, folder
):
    append(
        warehouse,
        MATCH_CLEAN,
        [header_row(1, winner="NA"), header_row(2, city=None), header_row(3)],
    )
    update_star(warehouse)
    last_batch = warehouse.table(WAITING_MATCHES).version().last

    append(
        warehouse,
        MATCH_CLEAN,
        [header_row(1, "later.json", day=1), header_row(2, "earlier.json", day=-1)],
    )
    append(
        warehouse,
        DELIVERY_CLEAN,
        [
            delivery_row(1, 1, "later.json", day=1),
            delivery_row(2, 1, "earlier.json", day=-1),
        ],
    )
    assert values(update_star(warehouse).matches, "match_id") == [2]
    assert values(warehouse.table(WAITING_MATCHES).read(after=last_batch)) == []


def test_incremental_team_player_and_referee_loads_are_idempotent(
    spark, warehouse, folder, stored_dimensions
):
    append(warehouse, MATCH_CLEAN, [header_row(1, second_team="Kites")])
    append(
        warehouse,
        PLAYER_CLEAN,
        squad_rows(1, "Larks", "Ann", "Dot") + squad_rows(1, "Kites", "Ann"),
    )
    append(warehouse, RAW, [raw_row(document(1))])
    expected_inserts = {
        dimensions.team_dim_increment: [(8, "Kites")],
        dimensions.player_dim_increment: [(22, 7, "Dot"), (23, 8, "Ann")],
        dimensions.referee_dim_increment: [(5, "Ulf"), (6, "Uma")],
    }
    assert {
        job: values(job(spark, folder)) for job in expected_inserts
    } == expected_inserts
    mtimes_before = get_file_mtimes(folder)
    assert [values(job(spark, folder)) for job in expected_inserts] == [[], [], []]
    assert get_file_mtimes(folder) == mtimes_before


def test_deliveries_with_skewed_player_name_are_repartitioned_before_fan_out(spark):
    players_df = create_df(
        spark, PLAYER_DIM.columns, [(key, key, "Ann") for key in range(40)]
    )
    delivery_df = create_df(
        spark,
        DELIVERY_CLEAN.columns,
        [delivery_row(1, bowler="Ann", non_striker="Ann")],
    )
    fact_df = build_delivery_fact(
        delivery_df, create_df(spark, TEAM_DIM.columns, [(1, "Larks")]), players_df
    )
    rows_per_partition = values(fact_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(rows_per_partition) == 40**3 and max(rows_per_partition) <= 40**3 / 3
