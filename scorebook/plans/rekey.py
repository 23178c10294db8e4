"""Reassign dimension surrogate keys while preserving referential integrity.

The dimensions and all tables that reference them are replaced atomically, so readers and later runs
never see a mix of old and new keys.
"""

import datetime
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from scorebook.functions.calendar import UNKNOWN_KEY, date_to_key, key_to_date
from scorebook.operators.joins import lookup_join, select_renamed, union_all
from scorebook.operators.ordered import add_row_numbers
from scorebook.schemas import (
    ALL_MATCHES,
    DELIVERIES_BY_SQUAD,
    DELIVERY_FACT,
    MATCH_FACT,
    MATCH_TYPE_DIM,
    PLAYER_DIM,
    REFEREE_DIM,
    TEAM_DIM,
    VENUE_DIM,
    TableSpec,
)
from scorebook.session import run_in_parallel
from scorebook.sources.warehouse import Warehouse, open_warehouse

PLACEHOLDER_KEY = 0

# Tables with foreign keys to dimensions, mapped to the default key each uses for a missing dimension member.
DEPENDENTS = dict.fromkeys((PLAYER_DIM, MATCH_FACT, DELIVERY_FACT), PLACEHOLDER_KEY)
DEPENDENTS |= dict.fromkeys((ALL_MATCHES, DELIVERIES_BY_SQUAD), UNKNOWN_KEY)

NAMED_DIMENSIONS = (TEAM_DIM, PLAYER_DIM, VENUE_DIM, REFEREE_DIM, MATCH_TYPE_DIM)


def star_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Renumber the five named dimensions from 1 in name order and re-key the facts; return the key mapping."""
    warehouse = open_warehouse(spark, folder)
    read_versions = warehouse.versions(*NAMED_DIMENSIONS, *DEPENDENTS)
    rekeyed_dfs = run_in_parallel(
        spark,
        *(partial(_assign_keys_by_name, warehouse, spec) for spec in NAMED_DIMENSIONS)
    )
    rekeyed_dims = dict(zip(NAMED_DIMENSIONS, rekeyed_dfs))
    warehouse.replace_together(
        rekey_dependent_tables(warehouse, rekeyed_dims), read_versions
    )

    report = union_all(
        [
            _moves(spec, df).withColumn("table_name", lit(spec.plain_name))
            for spec, df in rekeyed_dims.items()
        ]
    )
    count_sources = {
        "match_references": MATCH_FACT,
        "delivery_references": DELIVERY_FACT,
    }
    for count_column, fact_spec in count_sources.items():
        reference_counts = _count_key_references(
            warehouse.read(fact_spec), fact_spec
        ).withColumnRenamed("count", count_column)
        report = lookup_join(report, reference_counts, ["table_name", "new_id"], "left")
    return report.fillna(0, list(count_sources)).select(
        "table_name", "old_id", "new_id", *count_sources
    )


def rekey_dependent_tables(
    warehouse: Warehouse, rekeyed_dims: Mapping[TableSpec, DataFrame]
) -> dict[TableSpec, DataFrame]:
    """Return ``rekeyed_dims``, which must include ``old_id``, and their dependent tables with foreign keys remapped."""
    key_mappings = {spec: _moves(spec, df) for spec, df in rekeyed_dims.items()}
    replacements = dict(rekeyed_dims)
    for spec, default_key in DEPENDENTS.items():
        fk_mappings = {
            fk_column: key_mappings[dimension]
            for fk_column, dimension in spec.references.items()
            if dimension in key_mappings
        }
        if fk_mappings and warehouse.table(spec).exists():
            df = replacements[spec] if spec in replacements else warehouse.read(spec)
            for fk_column, mapping_df in fk_mappings.items():
                df = lookup_join(
                    df,
                    select_renamed(
                        mapping_df, **{fk_column: "old_id"}, new_id="new_id"
                    ),
                    [fk_column],
                    "left",
                )
                df = df.withColumn(
                    fk_column, coalesce("new_id", lit(default_key))
                ).drop("new_id")
            replacements[spec] = df
    return replacements


def shift_date_keys(
    warehouse: Warehouse, before: datetime.date, after: datetime.date
) -> dict[TableSpec, DataFrame]:
    """Return the tables with a date key, re-keyed for a calendar start date change from ``before`` to ``after``."""
    shifted_key = when(
        col("date_id") != UNKNOWN_KEY,
        date_to_key(key_to_date("date_id", before), after),
    ).otherwise(UNKNOWN_KEY)
    date_keyed_specs = (
        spec
        for spec in DEPENDENTS
        if "date_id" in spec.references and warehouse.table(spec).exists()
    )
    return {
        spec: warehouse.read(spec).withColumn("date_id", shifted_key)
        for spec in date_keyed_specs
    }


def _assign_keys_by_name(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    (key_column,) = spec.key
    dim_df = warehouse.read(spec).withColumnRenamed(key_column, "old_id")
    order_by = spec.natural_key
    if spec is PLAYER_DIM:
        dim_df = lookup_join(dim_df, warehouse.read(TEAM_DIM), ["team_id"], "left")
        dim_df = dim_df.withColumn("no_team", isnull("team_name"))
        order_by = ("no_team", "team_name", "player_name")
    return add_row_numbers(dim_df, [*order_by, "old_id"], key_column)


def _moves(spec: TableSpec, dim_df: DataFrame) -> DataFrame:
    return select_renamed(dim_df, old_id="old_id", new_id=spec.key[0])


def _count_key_references(fact_df: DataFrame, fact_spec: TableSpec) -> DataFrame:
    """Count the references in ``fact_df`` to each key of each named dimension."""
    reference_structs = [
        struct(
            lit(dimension.plain_name).alias("table_name"),
            col(fk_column).alias("new_id"),
        )
        for fk_column, dimension in fact_spec.references.items()
        if dimension in NAMED_DIMENSIONS
    ]
    return (
        fact_df.select(inline(array(*reference_structs)))
        .groupBy("table_name", "new_id")
        .count()
    )
