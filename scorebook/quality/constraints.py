"""Validate declared table constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from scorebook.functions.cricket import sum_or_zero
from scorebook.operators.joins import create_literal_df, lookup_join, union_all
from scorebook.schemas import (
    CORE_TABLES,
    DATE_DIM,
    DELIVERY_FACT,
    MATCH_FACT,
    PLAYER_DIM,
    TableSpec,
    columns_of_type,
)
from scorebook.sources.table import any_null
from scorebook.sources.warehouse import Warehouse, open_warehouse

PLACE = ("table_name", "column_name")


class ForeignKey(NamedTuple):
    """A foreign key from ``column`` in ``table`` to the primary key of ``parent``."""

    table: TableSpec
    column: str
    parent: TableSpec


class ValueRule(NamedTuple):
    """A column-level constraint. ``broken`` is a SQL predicate that is true for violating rows."""

    rule: str
    column: str
    broken: str


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of every unique, foreign key, not-null and width constraint in the warehouse."""
    return constraint_report(open_warehouse(spark, folder))


def check_star_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphans for each star schema foreign key except the date key, a day count that needs no lookup."""
    tables = (PLAYER_DIM, MATCH_FACT, DELIVERY_FACT)
    references = [
        reference
        for reference in get_foreign_keys(tables)
        if reference.parent is not DATE_DIM
    ]
    counts = count_orphans(open_warehouse(spark, folder), references)
    return counts.replace(
        {spec.name: spec.plain_name for spec in tables}, subset="table_name"
    )


def constraint_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per declared constraint with the number of rows checked and violations found.

    The rule types are 'unique', 'reference', 'not_null' and 'width'. Rows rejected on write count
    toward not-null violations. Date keys are checked only once the date dimension has been loaded.
    """
    references = [
        reference
        for reference in get_foreign_keys(CORE_TABLES)
        if reference.parent is not DATE_DIM or warehouse.table(DATE_DIM).version().last
    ]
    orphans = count_orphans(warehouse, references).select(
        *PLACE,
        lit("reference").alias("rule"),
        "checked_rows",
        col("orphan_rows").alias("violations"),
    )
    findings = union_all(
        [_count_duplicate_keys(warehouse), orphans, *_count_value_violations(warehouse)]
    )
    return findings.select(
        "table_name", "rule", "column_name", "checked_rows", "violations"
    )


def get_foreign_keys(specs: Sequence[TableSpec]) -> list[ForeignKey]:
    return [
        ForeignKey(spec, column, parent)
        for spec in specs
        for column, parent in spec.references.items()
    ]


def not_null_rules(spec: TableSpec) -> list[ValueRule]:
    return [ValueRule("not_null", name, f"{name} is null") for name in spec.not_null]


def width_rules(spec: TableSpec) -> list[ValueRule]:
    numeric_rules = [
        ValueRule("width", name, f"abs({name}) >= {10**digits}")
        for name, digits in spec.max_digits.items()
    ]
    string_rules = [
        ValueRule("width", name, f"length({name}) > {length}")
        for name, length in spec.max_length.items()
    ]
    return numeric_rules + string_rules


def count_orphans(warehouse: Warehouse, references: Sequence[ForeignKey]) -> DataFrame:
    """Count checked rows, orphan rows and distinct orphan keys for each foreign key.

    Each table is scanned once for all its foreign key columns and aggregated to distinct values, then
    a single join checks all references. Null foreign keys are not counted as orphans.
    """
    labels = ", ".join(
        f"struct('{table.name}', '{column}', '{parent.name}')"
        for table, column, parent in references
    )
    value_dfs = []
    for spec in dict.fromkeys(reference.table for reference in references):
        stack_args = [
            f"{index}, {column}"
            for index, (table, column, _) in enumerate(references)
            if table is spec
        ]
        value_dfs.append(
            warehouse.read(spec).selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) as (number, value)"
            )
        )
    value_counts = (
        union_all(value_dfs)
        .groupBy("number", "value")
        .agg(count("*").alias("uses"))
        .withColumn("label", expr(f"array({labels})[number]"))
        .select("label.*", "value", "uses")
        .toDF(*PLACE, "parent", "value", "uses")
    )
    parent_keys = union_all(
        [
            warehouse.read(parent).select(
                lit(parent.name).alias("parent"), col(*parent.key).alias("value")
            )
            for parent in dict.fromkeys(reference.parent for reference in references)
        ]
    )
    joined = lookup_join(
        value_counts,
        parent_keys.distinct().withColumn("found", lit(True)),
        ["parent", "value"],
        "left",
    )
    is_orphan = col("value").isNotNull() & col("found").isNull()
    return (
        _add_placeholder_rows(
            joined, [(table.name, column) for table, column, _ in references]
        )
        .groupBy(*PLACE)
        .agg(
            sum_or_zero("uses").alias("checked_rows"),
            sum_or_zero(when(is_orphan, col("uses"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )


def count_violations(
    df: DataFrame, table_name: str, rules: Sequence[ValueRule]
) -> DataFrame:
    """Return one row per rule with the number of violating rows in ``df``, counted in a single pass."""
    findings_sql = ", ".join(
        f"struct('{rule}', '{name}', count(*), count_if({predicate}))"
        for rule, name, predicate in rules
    )
    return df.selectExpr(f"array({findings_sql}) as findings").selectExpr(
        f"'{table_name}' as table_name",
        "inline(findings) as (rule, column_name, checked_rows, violations)",
    )


def find_width_violations(
    df: DataFrame, key: Sequence[str], max_digits: Mapping[str, int]
) -> DataFrame:
    """Return one row per value that exceeds its column's limit in ``max_digits``."""
    measures = [
        struct(
            lit(name).alias("measure"),
            col(name).cast("bigint").alias("measure_value"),
            lit(digits).alias("max_digits"),
        )
        for name, digits in max_digits.items()
    ]
    unpivoted = df.select(*key, inline(array(*measures)))
    return unpivoted.filter(F.abs("measure_value") >= F.pow(lit(10), "max_digits"))


def _count_duplicate_keys(warehouse: Warehouse) -> DataFrame:
    """Count uniqueness violations: every row after the first for a key value, and every row with a null key."""
    keys = [
        (spec, key)
        for spec in CORE_TABLES
        for key in (spec.key, spec.natural_key)
        if key
    ]
    value_dfs = [
        warehouse.read(spec).select(
            lit(spec.name).alias("table_name"),
            lit(", ".join(key)).alias("column_name"),
            when(~any_null(key), to_json(struct(*key))).alias("value"),
        )
        for spec, key in keys
    ]
    value_counts = (
        union_all(value_dfs).groupBy(*PLACE, "value").agg(count("*").alias("uses"))
    )
    return (
        _add_placeholder_rows(
            value_counts, [(spec.name, ", ".join(key)) for spec, key in keys]
        )
        .groupBy(*PLACE, lit("unique").alias("rule"))
        .agg(
            sum_or_zero("uses").alias("checked_rows"),
            (sum_or_zero("uses") - count("value")).alias("violations"),
        )
    )


def _count_value_violations(warehouse: Warehouse) -> list[DataFrame]:
    findings = []
    for spec in CORE_TABLES:
        if rules := not_null_rules(spec) + width_rules(spec):
            table = warehouse.table(spec)
            # Rows rejected with a remark were excluded intentionally and are already listed in the quarantine.
            df = (
                table.read()
                if spec.remarks
                else table.read().unionByName(table.set_aside())
            )
            findings.append(count_violations(df, spec.name, rules))
    return findings


def _add_placeholder_rows(
    counts: DataFrame, table_columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Add a placeholder row for each (table, column) pair so empty tables still appear in the report."""
    return union_all(
        [
            counts,
            create_literal_df(
                counts.sparkSession, table_columns, columns_of_type("string", *PLACE)
            ),
        ]
    )
