"""End-to-end tests for file formats with custom null tokens, from landing files to reports."""

import json

import pytest

from scorebook import cli
from scorebook.plans.formats import file_format_load
from scorebook.plans.load import raw_bulk_load
from scorebook.plans.refresh import full_refresh
from scorebook.reports.raw import raw_attributes
from scorebook.schemas import MATCH_CLEAN, REFEREE_DIM, REJECTS
from scorebook.sources.formats import STANDARD
from scorebook.sources.warehouse import open_warehouse
from tests.samples import ball, document, innings, write_landing_file
from tests.support import values


def test_null_tokens_and_root_array_handling_depend_on_file_format(
    spark, landing, folder
):
    played = [
        innings(
            "Larks",
            [
                ball(bowler="unknown"),
                ball(bowler=""),
                ball(bowler="null"),
                ball(bowler="Unknown"),
            ],
        )
    ]
    write_landing_file(
        landing,
        "1.json",
        document(
            1, played=played, city="N/A", dates=[""], players={"TBC": ["n/a", "Ann"]}
        ),
    )
    write_landing_file(landing, "2.json", [document(2)])
    result_df = file_format_load(spark, str(landing), folder)
    assert values(
        result_df,
        "format_name",
        "match_type_number",
        "city",
        "date_text",
        "player_rows",
        "delivery_rows",
    ) == [
        ("custom", 1, None, "", 1, 3),
        ("standard", 1, "N/A", None, 2, 2),
        ("standard", 2, "Exton", "2020-03-01", 4, 4),
    ]
    actual = values(
        open_warehouse(spark, f"{folder}/custom").read(REJECTS), "file_name", "reason"
    )
    assert actual == [("2.json", "not_object")]


def test_warehouse_persists_initial_file_format(spark, landing, folder, tmp_path):
    (tmp_path / "feed.json").write_text(
        json.dumps({"name": "dashes", "null_tokens": ["-"]})
    )
    cli.run_command(
        spark,
        cli.build_parser().parse_args(
            ["init", folder, "--file-format", str(tmp_path / "feed.json")]
        ),
    )
    write_landing_file(
        landing,
        "1.json",
        document(
            1,
            season="-",
            team_type="",
            officials={"match_referees": ["Rae"], "umpires": ["-"]},
        ),
    )

    full_refresh(spark, str(landing), folder)
    warehouse = open_warehouse(spark, folder)
    for df in (warehouse.read(MATCH_CLEAN), raw_attributes(spark, folder)):
        assert values(df, "season", "team_type") == [(None, "")]
    assert values(warehouse.read(REFEREE_DIM), "referee_name") == ["Rae"]
    with pytest.raises(ValueError, match="has the file format dashes"):
        raw_bulk_load(spark, str(landing), folder, STANDARD)
