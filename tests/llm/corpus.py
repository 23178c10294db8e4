"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Column names the operators use internally. Tests add them with the types least likely to be compatible.
INTERNAL_COLUMN_NAMES = (
    "doc",
    "version",
    "_doc",
    "_VERSION",
    "_other__doc",
    "finding",
    "_finding",
    "_fields",
    "node",
    "count",
    "key",
    "line",
    "place",
    "value",
    "size",
    "rank",
    "bucket",
    "first",
    "col",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\x0b\x0c",
    "one",
    "two words",
    "1234 5678",
    "\x00\x1c\x85\xa0",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ß",
    "é à \u0301 日本語のテキスト。次の文 😀👨\u200d👩\u200d👧",
    "it's  I'LL 'tis '' ²³ ½ ١٢٣",
    " a\u3000 b  c",
]


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a string column to ``df`` for every internal column name and each of ``extra_names``."""
    return df.selectExpr(
        "*",
        *(f"'clutter' as `{name}`" for name in (*INTERNAL_COLUMN_NAMES, *extra_names)),
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, independent of partitioning."""
    return sort_rows(map(tuple, df.select(*(columns or ["*"])).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def generate_words(rng: random.Random, count: int, vocabulary: int = 2000) -> list[str]:
    return [
        f"w{int(vocabulary * rng.random() ** 2)}".translate(_DIGITS_TO_LETTERS)
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), 10**6
        )
    return words


def min_connected_ids(ids: list[int], edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the minimum id in each node's connected component. ``edges`` are pairs of indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [min(ids[node] for node in component) for component in components]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


_DIGITS_TO_LETTERS = str.maketrans("0123456789", "aeioustnrl")
