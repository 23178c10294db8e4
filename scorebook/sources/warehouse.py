"""Warehouse storage layout: one directory per layer, each with one subdirectory per table.

A full refresh builds the next generation alongside the active one, which readers keep using until the
new one is complete::

    <folder>/0002/_warehouse.json    written when the generation is activated
    <folder>/0002/<layer>/<table>/
    <folder>/0002/_streams/<name>/   one checkpoint per loader and consumer
    <folder>/0002/_changes/0001/     a multi-table overwrite transaction
"""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub

from scorebook.functions.calendar import DEFAULT_START_DATE
from scorebook.schemas import (
    CLEAN_LAYER,
    CORE_TABLES,
    DATE_DIM,
    MARTS,
    RAW_LAYER,
    REJECTS,
    STAR_LAYER,
    TableSpec,
)
from scorebook.session import configure, run_in_parallel
from scorebook.sources.folders import Folder
from scorebook.sources.formats import STANDARD, FileFormat
from scorebook.sources.scratch import new_scratch_path
from scorebook.sources.table import ConcurrentWriteError, Table, Version

WAREHOUSE_METADATA_FILE = "_warehouse.json"
CHANGES, MOVES = "_changes", "_moves.json"
ALL_LAYERS = (RAW_LAYER, CLEAN_LAYER, STAR_LAYER)
RAW_AND_CLEAN_LAYERS = (RAW_LAYER, CLEAN_LAYER)


class Warehouse:
    """One generation of a warehouse.

    ``imports`` is a directory of plain Parquet tables that provide the initial rows for the tables in ``layers``.
    They are read in place and never modified. All jobs parse files and documents using ``file_format``.
    """

    def __init__(
        self,
        root: Folder,
        imports: str | None = None,
        layers: Sequence[str] = ALL_LAYERS,
        file_format: FileFormat = STANDARD,
    ):
        self.spark = configure(root.spark)
        self.root = root
        self.imports = imports
        self.layers = tuple(layers) if imports else ()
        self.file_format = file_format
        self.null_tokens = file_format.null_tokens

    def table(self, spec: TableSpec) -> Table:
        import_source = Folder(self.spark, f"{self.imports}/{spec.plain_name}.parquet")
        is_imported = (
            spec.plain_name
            and spec.layer in self.layers
            and (spec in CORE_TABLES or import_source.exists())
        )
        return Table(
            self.root / spec.layer / spec.name,
            spec,
            import_source.path if is_imported else None,
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def versions(self, *specs: TableSpec) -> dict[TableSpec, Version]:
        return {spec: self.table(spec).version() for spec in specs}

    def replace_together(
        self,
        replacements: Mapping[TableSpec, DataFrame],
        expected_versions: Mapping[TableSpec, Version],
    ) -> None:
        """Overwrite several tables in one transaction, aborting if any is no longer at its expected version.

        All tables are staged first, after which only renames remain. If the run is interrupted, the pending
        renames are completed the next time the warehouse is opened.
        """
        changes_dir = self.root / CHANGES
        with changes_dir.draft() as staging_dir:
            steps = (
                partial(
                    self.table(spec).prepare_replacement,
                    df,
                    staging_dir / spec.name,
                    expected_versions[spec],
                )
                for spec, df in replacements.items()
            )
            target_paths = [
                batch_dir.path.removeprefix(f"{self.root.path}/")
                for batch_dir in run_in_parallel(self.spark, *steps)
            ]
            staging_dir.write_note(
                MOVES,
                {
                    spec.name: target_path
                    for spec, target_path in zip(replacements, target_paths)
                },
            )
            if self.versions(
                *expected_versions
            ) != expected_versions or not staging_dir.rename_to(
                changes_dir / _next_generation_name(changes_dir)
            ):
                raise ConcurrentWriteError(
                    "Another writer has changed one of the tables"
                )
        self.finish_changes()

    def finish_changes(self) -> "Warehouse":
        """Complete any pending renames from the latest :meth:`replace_together` transaction."""
        for change_number in (self.root / CHANGES).numbers()[-1:]:
            change_dir = self.root / CHANGES / f"{change_number:04d}"
            for table_name, target_path in change_dir.read_note(MOVES).items():
                if (change_dir / table_name).exists() and not (
                    self.root / target_path
                ).exists():
                    (change_dir / table_name).rename_to(self.root / target_path)
                if (change_dir / table_name).exists():
                    raise ConcurrentWriteError(
                        f"Another writer has taken the place of {change_dir.path}/{table_name}"
                    )
        return self

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view for ``spark.sql``."""
        for spec in (*CORE_TABLES, REJECTS, *MARTS):
            self.read(spec).createOrReplaceTempView(spec.name)

    def checkpoint(self, name: str) -> str:
        return (self.root / "_streams" / name).path

    def day_one(self) -> datetime.date | None:
        """Return the date with date key 1, or None if the date dimension has not been initialized."""
        dates_df = (
            self.read(DATE_DIM).filter(col("date_id") > 0)
            if self.table(DATE_DIM).exists()
            else None
        )
        start_date_row = (
            dates_df
            and dates_df.select(
                date_sub("full_dt", (col("date_id") - 1).cast("int"))
            ).first()
        )
        return (
            start_date_row[0]
            if start_date_row
            else DEFAULT_START_DATE if STAR_LAYER in self.layers else None
        )

    def go_live(self) -> "Warehouse":
        """Activate this generation so that :func:`open_warehouse` opens it."""
        self.root.write_note(
            WAREHOUSE_METADATA_FILE,
            {
                "imports": self.imports,
                "layers": self.layers,
                "format": asdict(self.file_format),
            },
        )
        return self


def open_warehouse(
    spark: SparkSession, folder: str, layers: Sequence[str] = ALL_LAYERS
) -> Warehouse:
    """Open the warehouse in ``folder``.

    A directory of plain Parquet tables is treated as read-only. It is opened as a scratch warehouse that
    imports the tables in ``layers``; use :func:`create_warehouse` to persist what jobs write to them.
    """
    active_warehouse = _find_active_generation(Folder(spark, folder).existing())
    return active_warehouse or Warehouse(
        Folder(spark, new_scratch_path(spark, "warehouse")), str(folder), layers
    )


def find_active_warehouse(spark: SparkSession, folder: str | None) -> Warehouse | None:
    """Return the active warehouse in ``folder``, or None if there is none."""
    return _find_active_generation(Folder(spark, folder)) if folder else None


def create_warehouse(
    spark: SparkSession,
    folder: str | None = None,
    imports: str | None = None,
    layers: Sequence[str] = ALL_LAYERS,
    file_format: FileFormat | None = None,
) -> Warehouse:
    """Open the warehouse in ``folder``, creating it if needed. Defaults to a scratch directory."""
    warehouse = (
        find_active_warehouse(spark, folder)
        or create_next_generation(spark, folder, imports, layers, file_format).go_live()
    )
    if file_format not in (None, warehouse.file_format):
        raise ValueError(
            f"{folder} has the file format {warehouse.file_format.name}; a full refresh can change it"
        )
    return warehouse


def create_next_generation(
    spark: SparkSession,
    folder: str | None = None,
    imports: str | None = None,
    layers: Sequence[str] = ALL_LAYERS,
    file_format: FileFormat | None = None,
) -> Warehouse:
    """Create a generation that is not visible to readers of ``folder`` until it is activated."""
    base_dir = Folder(spark, folder or new_scratch_path(spark, "warehouse"))
    root = base_dir / _next_generation_name(base_dir)
    root.create()
    return Warehouse(
        root,
        imports and Folder(spark, imports).qualified(),
        layers,
        file_format or STANDARD,
    )


def _next_generation_name(parent: Folder) -> str:
    return f"{max(parent.numbers(), default=0) + 1:04d}"


def _find_active_generation(base_dir: Folder) -> Warehouse | None:
    for generation in reversed(base_dir.numbers()):
        root = base_dir / f"{generation:04d}"
        if (root / WAREHOUSE_METADATA_FILE).exists():
            metadata = root.read_note(WAREHOUSE_METADATA_FILE)
            file_format = (
                FileFormat(**metadata["format"]) if "format" in metadata else STANDARD
            )
            return Warehouse(
                root, metadata["imports"], metadata["layers"], file_format
            ).finish_changes()
    return None
