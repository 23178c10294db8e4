"""Tests for loading files from landing directories on disk. The corrupted files are synthetic."""

import hashlib
import json

import pytest
from pyspark.sql.functions import lit

from scorebook.functions.json_values import MAX_DEPTH
from scorebook.operators.documents import (
    FILE_COLUMNS,
    screen_documents,
    with_content_key,
)
from scorebook.plans import load
from scorebook.plans.clean import delivery_clean
from scorebook.plans.load import load_files, load_rejects, raw_bulk_load
from scorebook.reports.landing import file_inventory
from scorebook.reports.raw import raw_attributes
from scorebook.schemas import LANDED_FILES, RAW, REJECTS
from scorebook.sources.landing import POLLED, WATCHED, LandingFolder
from scorebook.sources.table import Table
from scorebook.streaming import arrivals, expected_sql, ingest, live
from tests.samples import arrival_timestamp, document, write_landing_file, landing_row
from tests.support import (
    assert_same_rows,
    corrupt_table_files,
    query_duckdb,
    get_file_mtimes,
    delete_last_commit,
    create_df,
    get_physical_plan,
    session_settings,
    values,
)


def test_raw_load_stores_full_documents_with_lineage(spark, landing, warehouse, folder):
    content = document(1, notes={"unknown key": ["é", 2.5, None]})
    write_landing_file(landing, "stage/new year/1.json", content, day=3)
    write_landing_file(landing, "stage/flawed.json", [7, content])
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        raw_bulk_load(spark, str(landing), folder)

    mixed_file_row, valid_file_row = (
        warehouse.read(RAW).orderBy("stg_file_name").collect()
    )
    content_hash = hashlib.sha256(json.dumps(content).encode()).hexdigest()
    assert valid_file_row[:4] == (
        "stage/new year/1.json",
        1,
        content_hash,
        arrival_timestamp(3),
    )
    assert mixed_file_row[:2] == ("stage/flawed.json", 2)
    for row in (valid_file_row, mixed_file_row):
        assert {name: json.loads(row[name]) for name in content} == content


def test_load_deduplicates_files_by_content(spark, landing, folder):
    write_landing_file(landing, "stage/late.json", document(1), day=2)
    write_landing_file(landing, "stage/b.json", document(1))
    write_landing_file(landing, "stage/a.json", document(1))
    write_landing_file(landing, "stage/bad.json", "{")
    assert values(raw_bulk_load(spark, str(landing), folder), "stg_file_name") == [
        "stage/a.json"
    ]

    mtimes_before = get_file_mtimes(folder)
    write_landing_file(landing, "bucket/earlier.json", document(1), day=-5)
    assert values(raw_bulk_load(spark, str(landing), folder)) == []
    assert get_file_mtimes(folder) == mtimes_before

    write_landing_file(landing, "stage/c.json", document(2))
    write_landing_file(landing, "stage/d.json", document(2))
    inventory_df = file_inventory(spark, str(landing), folder).filter(
        "file_name rlike '/[bcd].json'"
    )
    assert values(inventory_df, "file_name", "copies", "status") == [
        ("stage/b.json", 4, "loaded"),
        ("stage/c.json", 2, "new"),
        ("stage/d.json", 2, "copy"),
    ]


def test_load_does_not_read_existing_raw_files(spark, landing, warehouse, folder):
    write_landing_file(landing, "1.json", document(1))
    raw_bulk_load(spark, str(landing), folder)
    corrupt_table_files(warehouse.table(RAW))
    write_landing_file(landing, "2.json", document(2))
    assert values(raw_bulk_load(spark, str(landing), folder), "match_type_number") == [
        2
    ]


def test_invalid_input_is_quarantined_and_valid_input_is_loaded(
    spark, landing, warehouse, folder
):
    valid = document(1)
    write_landing_file(
        landing,
        "mixed.json",
        [
            None,
            valid | {"meta": []},
            valid | {"info": "{}"},
            valid | {"innings": {}},
            valid,
        ],
    )
    write_landing_file(landing, "truncated.json", json.dumps(valid)[:-1])
    write_landing_file(
        landing,
        "latin1.json",
        json.dumps(document(2, city="Bogotá"), ensure_ascii=False).encode("latin-1"),
    )
    write_landing_file(landing, "nothing.json", [])
    assert values(
        load_rejects(spark, str(landing), folder), "file_name", "row_number", "reason"
    ) == [
        ("latin1.json", 0, "malformed"),
        ("mixed.json", 1, "not_object"),
        ("mixed.json", 2, "bad_meta"),
        ("mixed.json", 3, "bad_info"),
        ("mixed.json", 4, "bad_innings"),
        ("truncated.json", 0, "malformed"),
    ]
    assert values(warehouse.read(RAW), "stg_file_name", "stg_file_row_number") == [
        ("mixed.json", 5)
    ]


def test_poll_loads_only_new_files_regardless_of_modification_time(
    spark, landing, warehouse, folder
):
    def poll():
        return values(
            ingest.raw_scheduled_load(spark, str(landing), folder), "match_type_number"
        )

    write_landing_file(landing, "stage/1.json", document(1))
    write_landing_file(landing, "bucket/other.json", document(9))
    assert poll() == [1]
    write_landing_file(landing, "stage/2.json", document(2), day=-800)
    write_landing_file(landing, "stage/bad.json", "{")
    assert poll() == [2]

    mtimes_before = get_file_mtimes(folder)
    assert poll() == []
    delete_last_commit(folder)
    assert poll() == []
    assert get_file_mtimes(folder) == mtimes_before
    assert values(warehouse.read(REJECTS), "file_name") == ["stage/bad.json"]


def test_backlog_is_loaded_in_batches_oldest_first(landing, warehouse):
    for day, (name, number) in enumerate(
        {"z.json": 1, "y.json": 2, "x.json": 1, "w.json": 3}.items()
    ):
        write_landing_file(landing, name, document(number), day)
    ingest.poll_landings(warehouse, [LandingFolder(str(landing), files_per_batch=2)])
    loaded_df = warehouse.table(RAW).read(numbered=True)
    assert values(loaded_df, "batch", "stg_file_name") == [
        (1, "y.json"),
        (1, "z.json"),
        (2, "w.json"),
    ]


def test_concurrent_scheduled_load_and_auto_ingest_share_raw_table(landing, warehouse):
    landing.mkdir()
    queries = [
        ingest.start_scheduled_load(
            warehouse, LandingFolder(str(landing), POLLED), "1 second"
        ),
        ingest.start_auto_ingest(
            warehouse, LandingFolder(str(landing), WATCHED), "1 second"
        ),
    ]
    try:
        for number in (1, 2):
            write_landing_file(landing, f"stage/{number}.json", document(number))
            write_landing_file(landing, f"bucket/{number}.json", document(number))
            for query in queries:
                query.processAllAvailable()
            assert warehouse.read(RAW).count() == number
    finally:
        for query in queries:
            query.stop()


def test_two_path_load_content_is_independent_of_ingestion_order(spark, rough_tables):
    loaded_df = ingest.raw_two_path_load(spark, rough_tables).drop(
        "stg_file_name", "stg_modified_ts"
    )
    assert_same_rows(
        loaded_df.toArrow(),
        query_duckdb(rough_tables, expected_sql.RAW_TWO_PATH_CONTENT),
    )


def test_missing_landing_folder_raises(landing, warehouse):
    with pytest.raises(FileNotFoundError):
        ingest.poll_landings(warehouse, [LandingFolder(str(landing), POLLED)])


def test_large_values_and_nesting_within_limit_do_not_drop_valid_documents(
    spark, landing, warehouse, folder
):
    def build_json_with_nested_sibling(number, depth):
        return f"[{'[' * depth}{']' * depth}, {json.dumps(document(number))}]"

    write_landing_file(
        landing,
        "long.json",
        [document(1, notes="x" * 21_000_000), document(2, crowd=10**2000)],
    )
    write_landing_file(
        landing, "deep.json", build_json_with_nested_sibling(3, MAX_DEPTH - 5)
    )
    write_landing_file(
        landing, "abyss.json", build_json_with_nested_sibling(4, 100_000)
    )
    rejects = values(load_rejects(spark, str(landing), folder), "file_name", "reason")
    assert rejects == [("abyss.json", "malformed"), ("deep.json", "not_object")]
    assert values(
        delivery_clean(spark, folder).groupBy("match_type_number").count()
    ) == [(1, 4), (2, 4), (3, 4)]


def test_number_formatting_is_preserved_regardless_of_parser(
    spark, landing, warehouse, folder
):
    info = (
        '{"city":"1.50","match_type_number":17.0,"overs":50.0,"season":2019.10,"z":[-0,1E3,'
        + "9" * 45
        + "]}"
    )
    valid_json = f'{{"meta": {{"data_version": 1.10}}, "info": {info}, "innings": []}}'
    write_landing_file(landing, "sound.json", valid_json)
    write_landing_file(
        landing,
        "doubtful.json",
        valid_json.replace('"meta"', '"notes": "[rain]", "meta"'),
    )
    write_landing_file(
        landing, "number as key.json", valid_json.replace('"city"', "1.5")
    )
    assert values(load_rejects(spark, str(landing), folder), "file_name") == [
        "number as key.json"
    ]
    assert values(warehouse.read(RAW), "info") == [info] * 2
    attributes = values(
        raw_attributes(spark, folder),
        "data_version",
        "season",
        "overs",
        "match_type_number",
    )
    assert attributes == [("1.10", "2019.10", "50.0", None)] * 2


def test_empty_and_hidden_files_are_processed_except_in_progress_uploads(
    spark, landing, warehouse, folder
):
    uploaded_files = {
        "stage/1.json": document(1),
        "stage/_9.json": document(9),
        "stage/_old/x; y.json": document(8),
    }
    uploaded_files |= {"stage/_day=1/7.json": document(7), "stage/new/empty.json": ""}
    for name, content in (
        uploaded_files | {"stage/.2.json": "{", "stage/_temporary/3.json": "{"}
    ).items():
        write_landing_file(landing, name, content)

    actual = values(file_inventory(spark, str(landing)), "file_name", "modified_ts")
    assert actual == [(name, arrival_timestamp(0)) for name in sorted(uploaded_files)]
    assert values(raw_bulk_load(spark, str(landing)), "match_type_number") == [
        1,
        7,
        8,
        9,
    ]
    for expected_matches in ([1, 7, 8, 9], []):
        assert (
            values(
                ingest.raw_scheduled_load(spark, str(landing), folder),
                "match_type_number",
            )
            == expected_matches
        )
        assert values(
            live.stream_weekly_arrivals(spark, str(landing), folder),
            "files",
            "malformed_files",
        ) == [(5, 1)]
    assert values(warehouse.read(REJECTS), "file_name", "reason") == [
        ("stage/new/empty.json", "malformed")
    ]


def test_scanner_exposes_hidden_files_to_running_ingest_query(landing, warehouse):
    landing.mkdir()
    source = LandingFolder(str(landing), WATCHED)
    ingest_query = ingest.start_auto_ingest(warehouse, source, "1 second")
    write_landing_file(landing, "bucket/_1.json", document(1))
    scanner_query = arrivals.start_overlooked_file_scanner(warehouse, source, "1 hour")
    try:
        while not (scanner_query.lastProgress or scanner_query.awaitTermination(0.2)):
            pass
        ingest_query.processAllAvailable()
    finally:
        scanner_query.stop()
        ingest_query.stop()
    assert values(warehouse.read(RAW), "stg_file_name") == ["bucket/_1.json"]


def test_oversized_file_is_quarantined_once_without_being_read(
    spark, landing, warehouse
):
    write_landing_file(landing, "small.json", document(1))
    write_landing_file(landing, "large.json", document(2, notes="x" * 5000))
    source = LandingFolder(str(landing), max_file_bytes=4000)
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "4000"}):
        load_files(warehouse, source.read(spark))
        ingest.poll_landings(warehouse, [source])
    assert values(warehouse.read(REJECTS)) == [
        ("large.json", 0, "oversized", None, arrival_timestamp(0))
    ]
    assert values(warehouse.read(RAW), "stg_file_name") == ["small.json"]


def test_rerun_parses_only_new_content_but_reports_duplicates_of_rejected_files(
    spark, landing, folder, monkeypatch
):
    for name, content in {
        "1.json": document(1),
        "bad.json": "{",
        "mixed.json": [5, document(2)],
    }.items():
        write_landing_file(landing, name, content)
    load_rejects(spark, str(landing), folder)
    for name, content in {
        "3.json": document(3),
        "bad again.json": "{",
        "mixed again.json": [5, document(2)],
    }.items():
        write_landing_file(landing, name, content)

    parsed_dfs = []
    monkeypatch.setattr(
        load,
        "screen_documents",
        lambda files_df, split: parsed_dfs.append(files_df)
        or screen_documents(files_df),
    )
    rejects = values(load_rejects(spark, str(landing), folder), "file_name")
    assert [values(files_df, "file_name") for files_df in parsed_dfs] == [["3.json"]]
    assert rejects == ["bad again.json", "bad.json", "mixed again.json", "mixed.json"]


@pytest.mark.parametrize("contents", [1, 5])
def test_file_contents_are_not_shuffled(spark, monkeypatch, contents):
    monkeypatch.setattr(load, "BROADCAST_FILES", 2)
    rows = [
        landing_row(f"{day}.json", document(day % contents), day) for day in range(6)
    ]
    files_df = with_content_key(create_df(spark, LANDED_FILES.columns, rows))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        documents_df = screen_documents(
            load.select_new_content_files(
                files_df, files_df.select(*FILE_COLUMNS), files_df.filter(lit(False))
            )
        )
        assert "Exchange hashpartitioning" not in get_physical_plan(documents_df)
        assert values(documents_df, "stg_file_name") == [
            f"{day}.json" for day in range(contents)
        ]


def test_duplicate_landing_table_rows_are_loaded_once(spark, warehouse):
    assert (
        load_files(
            warehouse,
            create_df(
                spark, LANDED_FILES.columns, [landing_row("1.json", document(1))] * 2
            ),
        ).count()
        == 1
    )


@pytest.mark.parametrize(("others", "writes"), [([2, 3, 4, 5, 6, 7], 1), ([2, 1], 2)])
def test_commit_conflict_rewrites_data_only_when_content_overlaps(
    spark, warehouse, monkeypatch, others, writes
):
    def create_files_df(*numbers):
        return create_df(
            spark,
            LANDED_FILES.columns,
            [landing_row(f"{number}.json", document(number)) for number in numbers],
        )

    original_publish = Table._publish
    staged_paths = set()
    pending_matches = list(others)

    def publish_after_concurrent_append(table, staged_write, version):
        if table.spec is RAW:
            staged_paths.add(staged_write.path)
            if pending_matches:
                with monkeypatch.context() as patch:
                    patch.setattr(Table, "_publish", original_publish)
                    table.append(
                        screen_documents(
                            with_content_key(create_files_df(pending_matches.pop(0)))
                        )
                    )
        original_publish(table, staged_write, version)

    monkeypatch.setattr(Table, "_publish", publish_after_concurrent_append)
    load_files(warehouse, create_files_df(0, 1))
    assert len(staged_paths) == writes
    assert values(
        load.describe_documents(warehouse.read(RAW)), "match_type_number"
    ) == sorted({0, 1, *others})
