"""Split landed files into JSON documents and validate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    sha2,
    struct,
    transform,
    try_variant_get,
    when,
)

from scorebook.functions.json_values import (
    ARRAY,
    OBJECT,
    is_object,
    get_array_length,
    parse_elements,
    escape_numbers,
    extract_raw_elements,
    unescape_numbers,
)

# Required top-level keys of a document and their JSON types.
ROOT_KEYS = {"meta": OBJECT, "info": OBJECT, "innings": ARRAY}

# File-level rejection reasons.
MALFORMED, OVERSIZED = "malformed", "oversized"

# Columns that uniquely identify a landed file.
FILE_COLUMNS = ("file_name", "modified_ts", "content_key")


def with_content_key(files: DataFrame) -> DataFrame:
    """Add ``content_key``, a SHA-256 hash that identifies content regardless of file name (null if unreadable)."""
    return files.withColumn("content_key", sha2("file_text", 256))


def split_files(files: DataFrame, split_root_array: bool = True) -> DataFrame:
    """Return one row per document, with the variant ``document`` and its ``row_number`` within the file.

    ``files`` must have a ``content_key``. A root array yields one document per element. A file that isn't
    exactly one JSON value yields no rows.
    """
    return _explode_documents(files, parse_elements(col("file_text"), split_root_array))


def screen_documents(files: DataFrame, split_root_array: bool = True) -> DataFrame:
    """Validate the documents in ``files`` and return one raw row for each.

    ``files`` must have a ``content_key``. Rejected documents have a ``reason`` and null root values. A file
    that isn't exactly one JSON value yields a single row with row number 0. Only invalid files are fully
    parsed, to determine the rejection reason. Numbers keep their original formatting in both cases.
    """
    text = col("file_text")
    raw_elements = extract_raw_elements(text, ROOT_KEYS, split_root_array)
    documents = coalesce(
        transform(
            raw_elements,
            lambda element: _build_validation_result(
                None, [element[key] for key in ROOT_KEYS]
            ),
        ),
        transform(parse_elements(text, split_root_array), _validate_document),
        array(_build_validation_result(MALFORMED, [lit(None)] * len(ROOT_KEYS))),
    )
    reason = col("document.reason")
    return _explode_documents(
        files.withColumn("file_text", escape_numbers(text)), documents
    ).select(
        col("file_name").alias("stg_file_name"),
        when(reason == MALFORMED, 0)
        .otherwise(col("row_number"))
        .alias("stg_file_row_number"),
        col("content_key").alias("stg_file_hashkey"),
        col("modified_ts").alias("stg_modified_ts"),
        *(
            when(reason.isNull(), unescape_numbers(col("document")[key])).alias(key)
            for key in ROOT_KEYS
        ),
        reason,
    )


def _explode_documents(files: DataFrame, documents: Column) -> DataFrame:
    return (
        files.select(*FILE_COLUMNS, posexplode(documents).alias("index", "document"))
        .withColumn("row_number", col("index") + 1)
        .drop("index")
    )


def _validate_document(document: Column) -> Column:
    reason = (
        when(~is_object(document), "not_object")
        .when(~is_object(document, "$.meta"), "bad_meta")
        .when(~is_object(document, "$.info"), "bad_info")
        .when(get_array_length(document, "$.innings").isNull(), "bad_innings")
    )
    return _build_validation_result(
        reason, [try_variant_get(document, f"$.{key}", "string") for key in ROOT_KEYS]
    )


def _build_validation_result(
    reason: Column | str | None, root_values: list[Column]
) -> Column:
    root_fields = (
        value.cast("string").alias(key) for key, value in zip(ROOT_KEYS, root_values)
    )
    return struct(lit(reason).cast("string").alias("reason"), *root_fields)
