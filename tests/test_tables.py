"""Tests for committing batches, opening warehouses and managing scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from scorebook.schemas import TEAM_DIM
from scorebook.session import configure
from scorebook.sources import scratch
from scorebook.sources.scratch import (
    SHARED_FOLDER,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from scorebook.sources.table import ConcurrentWriteError
from scorebook.sources.warehouse import (
    create_warehouse,
    create_next_generation,
    open_warehouse,
)
from tests.support import append, get_file_mtimes, create_df, values, write_tables


@pytest.fixture
def table(warehouse):
    return warehouse.table(TEAM_DIM)


@pytest.fixture
def teams(spark):
    return lambda *rows: create_df(spark, TEAM_DIM.columns, rows)


def test_read_supports_time_travel_and_incremental_reads(table, teams):
    table.append(teams((1, "Larks")))
    first_version = table.version()
    table.append(teams((2, "Wrens")))
    assert values(table.read(numbered=True)) == [(1, "Larks", 1), (2, "Wrens", 2)]
    assert values(table.read(first_version)) == [(1, "Larks")]
    assert values(table.read(after=first_version.last)) == [(2, "Wrens")]


def test_append_aligns_columns_to_schema_by_name(spark, table):
    table.append(
        create_df(spark, {"other": "int", "team_name": "string"}, [(5, "Larks")])
    )
    assert table.read().dtypes == list(TEAM_DIM.columns.items())
    assert values(table.read()) == [(None, "Larks")]


def test_rows_violating_not_null_constraint_are_quarantined(table, teams):
    table.append(teams((1, "Larks"), (2, None)))
    assert values(table.read()) == [(1, "Larks")]
    assert values(table.set_aside()) == [(2, None)]


def test_replace_preserves_existing_files(table, teams, folder):
    original_df = table.append(teams((1, "Larks")))
    mtimes_before = get_file_mtimes(folder)
    table.replace(teams((2, "Wrens")))
    assert values(table.read()) == [(2, "Wrens")]
    assert values(original_df) == [(1, "Larks")]
    assert mtimes_before.items() <= get_file_mtimes(folder).items()
    assert [Path(path).name for path in table.superseded()] == ["000001"]


def test_compaction_preserves_progress_and_quarantined_rows(table, teams):
    for team_id, team_name in enumerate(["Larks", None, "Wrens"]):
        assert table.superseded() == []
        table.append(teams((team_id, team_name)), {"source": team_id})
        table.compact(max_batches=3)
    assert values(table.read(numbered=True)) == [(0, "Larks", 4), (2, "Wrens", 4)]
    assert values(table.set_aside()) == [(1, None)]
    assert table.version().progress == {"source": 2}


def test_empty_append_writes_no_files(table, teams, folder):
    mtimes_before = get_file_mtimes(folder)
    assert values(table.append(teams())) == []
    assert get_file_mtimes(folder) == mtimes_before


def test_failed_write_commits_no_partial_data(spark, table, folder):
    mtimes_before = get_file_mtimes(folder)
    failing_col = when(col("id") < 7, "Larks").otherwise(raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        table.append(
            spark.range(8, numPartitions=8).select(failing_col.alias("team_name"))
        )
    assert values(table.read()) == []
    assert {
        path for path in get_file_mtimes(folder) if "_drafts" not in path.parts
    } == set(mtimes_before)


def test_append_with_stale_version_is_rejected(table, teams):
    stale_version = table.version()
    table.append(teams((1, "Larks")))
    with pytest.raises(ConcurrentWriteError):
        table.append(teams((1, "Larks")), seen=stale_version)
    assert values(table.read()) == [(1, "Larks")]


def test_extend_recomputes_new_rows_after_concurrent_write(table, teams):
    def get_missing_rows(existing_df):
        if not table.version().last:
            table.append(teams((1, "Larks")))
        return teams((1, "Larks"), (2, "Wrens")).subtract(existing_df)

    assert values(table.extend(get_missing_rows)) == [(2, "Wrens")]
    assert values(table.read()) == [(1, "Larks"), (2, "Wrens")]


def test_append_to_imported_table_leaves_source_files_unchanged(
    spark, tmp_path_factory, folder
):
    import_dir = write_tables(
        tmp_path_factory.mktemp("plain"), stored_teams=[(1, "Larks")]
    )
    mtimes_before = get_file_mtimes(import_dir)
    append(
        create_warehouse(spark, folder, imports=import_dir), TEAM_DIM, [(2, "Wrens")]
    )
    append(open_warehouse(spark, import_dir), TEAM_DIM, [(3, "Kites")])
    assert values(open_warehouse(spark, folder).read(TEAM_DIM)) == [
        (1, "Larks"),
        (2, "Wrens"),
    ]
    assert get_file_mtimes(import_dir) == mtimes_before


def test_new_generation_is_hidden_until_published(spark, warehouse, folder):
    append(warehouse, TEAM_DIM, [(1, "Larks")])
    next_generation = create_next_generation(spark, folder)
    append(next_generation, TEAM_DIM, [(1, "Wrens")])
    assert values(open_warehouse(spark, folder).read(TEAM_DIM)) == [(1, "Larks")]
    next_generation.go_live()
    assert values(open_warehouse(spark, folder).read(TEAM_DIM)) == [(1, "Wrens")]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_path = get_first_input_file(materialize(spark.range(3), "outside"))
    with scratch_scope(spark):
        scoped_path = get_first_input_file(materialize(spark.range(3), "inside"))
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()
    assert unscoped_path.is_relative_to(spark.conf.get(SHARED_FOLDER))
    assert scoped_path.is_relative_to(spark.conf.get(SHARED_FOLDER))


def test_cluster_requires_shared_scratch_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        new_scratch_path(spark, "rows")


def test_cluster_uses_high_initial_partition_count_unless_shuffle_partitions_is_set(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    custom_session = spark.newSession()
    default_session = spark.newSession()
    default_session.conf.unset("spark.sql.shuffle.partitions")
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    assert (
        configure(custom_session).conf.get(conf_key, None),
        configure(default_session).conf.get(conf_key),
    ) == (None, "8192")
