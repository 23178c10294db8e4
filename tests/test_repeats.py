"""Test delivery row deduplication, using ``distinct()`` as the reference."""

import random

import pytest
from pyspark.sql.functions import lit

from scorebook.operators import repeats
from scorebook.operators.repeats import (
    deduplicate_first_document_rows,
    find_duplicate_candidates,
    deduplicate_rows,
)
from scorebook.schemas import DELIVERY_CLEAN
from tests.samples import delivery_row
from tests.support import create_df, values


def test_only_matches_with_duplicates_are_candidates(spark):
    multi_row_ball = [
        delivery_row(1, extra_type=extra_type, player_out=player_out)
        for extra_type in ("noballs", "byes")
        for player_out in ("Ann", "Bea")
    ]
    file_copies = [delivery_row(2), delivery_row(2, name="copy.json")]
    duplicates = [delivery_row(3), delivery_row(3, 2), delivery_row(3, 2)]
    assert values(
        find_duplicate_candidates(
            create_df(
                spark, DELIVERY_CLEAN.columns, multi_row_ball + file_copies + duplicates
            )
        )
    ) == [3]


def test_deduplication_matches_distinct_on_random_rows(spark):
    choice = random.Random(3).choice
    rows = [
        delivery_row(
            choice(range(400)),
            choice([-(2**31), -1, 0, 1, 31, 32, 33, 63, 64, 65, 2**31 - 1]),
            non_striker=choice([None, "Bea"]),
            player_out=choice([None, "Ann", "Bea"]),
            extra_type=choice([None, "wides"]),
        )
        for _ in range(1200)
    ]
    deliveries = create_df(spark, DELIVERY_CLEAN.columns, rows + rows[:150])
    assert values(
        deduplicate_rows(deliveries, find_duplicate_candidates(deliveries))
    ) == values(deliveries.distinct())


def test_detects_duplicates_for_any_over_number(spark):
    overs = [None, -(2**31), -64, -1, 0, 1, 63, 64, 65, 2**31 - 1]
    rows = [
        delivery_row(match_number, over_no=over)
        for match_number, over in enumerate(overs)
    ]
    long_innings = [
        delivery_row(99, ball, over_no=over)
        for over in range(1, 200)
        for ball in range(1, 8)
    ]
    deliveries = create_df(spark, DELIVERY_CLEAN.columns, rows + rows + long_innings)
    assert values(find_duplicate_candidates(deliveries)) == list(range(len(overs)))


@pytest.mark.parametrize("codes_clash", [False, True])
def test_keeps_only_deduplicated_rows_of_first_document(
    spark, monkeypatch, codes_clash
):
    if codes_clash:
        monkeypatch.setattr(repeats, "_document_code", lambda: lit(0))
    null_key_rows = [delivery_row(None)] * 2
    null_file_row = delivery_row(5, stg_file_name=None)
    expected = [
        delivery_row(1),
        delivery_row(2),
        delivery_row(3),
        delivery_row(4, non_striker=None),
        *null_key_rows,
        null_file_row,
    ]
    later_rows = [
        delivery_row(2, 2, "later.json", day=1),
        delivery_row(4, name="later.json", day=1),
    ]
    # When a match has several documents, one with incomplete lineage can't be identified as the first.
    ambiguous_rows = [delivery_row(6, stg_file_name=None), delivery_row(6, 2, day=1)]
    deliveries = create_df(
        spark,
        DELIVERY_CLEAN.columns,
        later_rows + expected + expected[2:4] + ambiguous_rows,
    )
    assert values(deduplicate_first_document_rows(deliveries)) == values(
        create_df(spark, DELIVERY_CLEAN.columns, expected)
    )
    assert values(deduplicate_first_document_rows(deliveries.limit(0))) == []
