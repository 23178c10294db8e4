"""Document key helpers for the operators that compare documents with each other.

A document is identified by an integer id and its text. Rows that match on both are the same document and get
the same result. Documents are ordered by id, nulls last, with ties broken by text hash.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, xxhash64

from scorebook.operators.joins import lookup_join

DOCUMENT_KEY = ["doc", "version"]

# Replaces a null id and sorts after all other ids.
NULL_ID_SENTINEL = 2**63 - 1


def build_document_key(id_col: str, text_col: str) -> list[Column]:
    """Return the ``DOCUMENT_KEY`` column expressions. Neither is ever null."""
    return [
        coalesce(col(id_col).cast("long"), lit(NULL_ID_SENTINEL)).alias("doc"),
        xxhash64(text_col).alias("version"),
    ]


def select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``DOCUMENT_KEY`` and ``text``, so input columns cannot collide with intermediate columns."""
    return docs.select(
        *build_document_key(id_col, text_col), col(text_col).alias("text")
    )


def join_document_results(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    results: DataFrame,
    build_output: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the fields of the struct ``build_output(finding)`` as columns.

    ``results`` must have the ``DOCUMENT_KEY`` columns and ``finding``, with at most one row per document.
    Unmatched documents get a null ``finding``.
    """
    *join_keys, result_col = (
        get_unused_column_name(docs, name) for name in (*DOCUMENT_KEY, "finding")
    )
    keyed = docs.withColumns(dict(zip(join_keys, build_document_key(id_col, text_col))))
    joined = lookup_join(
        keyed,
        results.select(*DOCUMENT_KEY, "finding").toDF(*join_keys, result_col),
        join_keys,
        "left",
    )
    return with_struct_fields(joined, build_output(col(result_col))).drop(
        *join_keys, result_col
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is wrapped in a generator (``explode``) so that Spark evaluates it once per row, however many
    fields are selected or filtered on.
    """
    temp_col = get_unused_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, explode(array(struct_expr)))
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that is not used in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while any(existing.endswith(name) for existing in existing_names):
        name += "_"
    return name
