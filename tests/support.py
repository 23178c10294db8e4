"""Helpers for building small test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from scorebook.schemas import CORE_TABLES, CORRECTIONS, LANDED_FILES, REVISIONS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,6)": pa.decimal128(10, 6),
}

PLAIN_TABLES = {LANDED_FILES.name: LANDED_FILES} | {
    spec.plain_name: spec
    for spec in (*CORE_TABLES, CORRECTIONS, REVISIONS)
    if spec.plain_name
}


def arrow_table(columns, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def create_df(spark, columns, rows):
    ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
    return spark.createDataFrame(arrow_table(columns, rows), ddl)


def append(warehouse, spec, rows):
    return warehouse.table(spec).append(create_df(warehouse.spark, spec.columns, rows))


def write_tables(output_dir, **rows_by_table):
    """Write every plain table to ``output_dir`` as Parquet. Unspecified tables are written empty."""
    for name, spec in PLAIN_TABLES.items():
        pq.write_table(
            arrow_table(spec.columns, rows_by_table.pop(name, [])),
            output_dir / f"{name}.parquet",
        )
    assert not rows_by_table
    return str(output_dir)


def values(df, *columns):
    """Collect ``df`` as a sorted list of tuples, or of scalars for a single column. Nulls sort first."""
    rows = (df.select(*columns) if columns else df).collect()
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in sorted_rows]


def query_duckdb(input_dir, sql):
    """Run a DuckDB query over the plain Parquet tables in ``input_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in PLAIN_TABLES:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_counts = _count_row_occurrences(actual)
    expected_counts = _count_row_occurrences(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (unexpected[:3], missing[:3]) == ([], [])


def get_file_mtimes(warehouse_dir):
    """Return the modification time of every table file in a warehouse, keyed by path."""
    paths = (
        path
        for path in Path(warehouse_dir).rglob("*")
        if path.is_file() and "_streams" not in path.parts
    )
    return {path: path.stat().st_mtime_ns for path in paths}


def corrupt_table_files(table):
    """Overwrite a test table's Parquet files with invalid bytes, so any job that reads them fails."""
    for path in Path(table.folder.path).rglob("*.parquet"):
        path.write_bytes(b"no longer a Parquet file")


def delete_last_commit(warehouse_dir):
    """Delete each test stream's latest checkpoint commit to simulate a crash between the write and the commit."""
    for commits_dir in Path(warehouse_dir).glob("*/_streams/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


def get_physical_plan(df):
    """Return the physical plan as text. After an action on ``df``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_plan_nodes(df, node_name):
    """Return every node named ``node_name``, such as 'Sort', in the initial physical plan."""
    matching_nodes = []
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == node_name:
            matching_nodes.append(node)
    return matching_nodes


def get_plan_node_inputs(df, node_name):
    """Return the description and input columns of every plan node named ``node_name``, such as 'Sort'."""
    return [
        (node.simpleString(100), list(node.child().schema().fieldNames()))
        for node in find_plan_nodes(df, node_name)
    ]


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _count_row_occurrences(table):
    def round_if_float(value):
        return round(value, 9) if isinstance(value, float) else value

    return Counter(
        zip(*(map(round_if_float, column.to_pylist()) for column in table.columns))
    )
