"""End-to-end CLI tests, from file ingestion to query results."""

from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

import pytest

from scorebook import cli
from scorebook.schemas import MATCH_CLEAN
from scorebook.sources.scratch import SHARED_FOLDER
from tests.samples import document, write_landing_file
from tests.support import get_file_mtimes, values


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        cli.run_command(
            spark, cli.build_parser().parse_args([str(arg) for arg in args])
        )
        return capsys.readouterr().out

    return run_cli


def test_help_describes_every_job():
    help_text = cli.build_parser().format_help()
    assert "full_refresh" in help_text and "Grounds ranked by the sixes" in help_text


def test_ingests_and_queries_without_leaving_scratch_tables(
    spark, command, landing, folder, tmp_path
):
    write_landing_file(
        landing, "1.json", [document(1), document(2, ("Kites", "Larks"))]
    )
    scratch_before = get_file_mtimes(spark.conf.get(SHARED_FOLDER))

    assert "The Meadow" in command("incremental_refresh", landing, "--target", folder)
    weekday_counts_sql = "select dayofweekname, count(*) from match_fact join date_dim using (date_id) group by all"
    assert "|Sun|2|" in command("sql", folder, weekday_counts_sql).replace(" ", "")
    command(
        "team_totals",
        folder,
        "--where",
        "match_type_number = 2",
        "--output",
        tmp_path / "totals",
    )

    assert values(spark.read.parquet(str(tmp_path / "totals"))) == [
        (2, "Kites", 8),
        (2, "Larks", None),
    ]
    assert get_file_mtimes(spark.conf.get(SHARED_FOLDER)) == scratch_before


def test_streaming_commands_load_landing_file_into_clean_tables(
    spark, command, landing, warehouse, folder
):
    landing.mkdir()
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                command, "listen", landing, folder, "--watch-every", "1 second"
            ),
            pool.submit(
                command, "follow", folder, "match_clean", "--every", "1 second"
            ),
        ]
        try:
            write_landing_file(landing, "bucket/1.json", document(1))
            for _ in range(120):
                if (
                    warehouse.table(MATCH_CLEAN).version().last
                    or wait(futures, 1, FIRST_COMPLETED).done
                ):
                    break
        finally:
            for stream in spark.streams.active:
                stream.stop()
    assert [future.exception() for future in futures] == [None, None]
    assert values(warehouse.read(MATCH_CLEAN), "match_type_number") == [1]


def test_options_are_converted_to_job_parameter_types(command, folder):
    command("init", folder)
    assert (
        command(
            "date_dim", folder, "--first", "2024-02-28", "--last", "2024-03-01"
        ).count("|2024-")
        == 3
    )


def test_missing_directory_raises_file_not_found(command, tmp_path):
    with pytest.raises(FileNotFoundError):
        command("stream_match_clean", tmp_path / "nowhere")
