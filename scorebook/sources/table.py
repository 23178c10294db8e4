"""Append-only Parquet tables with atomic batch commits.

A batch is written to a hidden staging directory and committed with a single rename, so readers and
streams never see a partial batch::

    <table>/000007/part=rows/*.parquet        valid rows
    <table>/000007/part=set_aside/*.parquet   quarantined rows that violate not-null constraints
    <table>/000007/_batch.json                first active batch number and the writers' source offsets

Committed files are never modified or deleted. An overwrite commits a batch that supersedes all
earlier ones. Like Spark's own checkpoints, this requires a file system with atomic renames.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, regexp_extract, when

from scorebook.schemas import TableSpec
from scorebook.sources.folders import Folder

log = logging.getLogger(__name__)

ROWS, SET_ASIDE = "rows", "set_aside"
BATCH_METADATA_FILE = "_batch.json"

# By default, a file stream ignores files more than a week older than the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Batch count above which the small tables read by every run are compacted.
MAX_BATCHES = 100

# Maximum bytes per trigger when streaming a backlog, so an interruption loses at most one micro-batch of work.
PORTION_BYTES = 2**36

# A writer's last processed offset for each source.
Progress = dict[str, int]


class ConcurrentWriteError(RuntimeError):
    """Another writer committed a batch after this writer read the table."""


@dataclass(frozen=True)
class Version:
    """A table snapshot covering batches ``first`` through ``last``. Batch 0 holds the imported rows."""

    first: int = 0
    last: int = 0
    progress: Progress = field(default_factory=dict)


class Table:
    """A warehouse table. ``imported`` is the path of existing Parquet data, read in place as its initial rows."""

    def __init__(self, folder: Folder, spec: TableSpec, imported: str | None = None):
        self.spark = folder.spark
        self.folder = folder
        self.spec = spec
        self.imported = imported

    def version(self) -> Version:
        batch_numbers = self.folder.numbers()
        if not batch_numbers:
            return Version()
        metadata = self._batch(batch_numbers[-1]).read_note(BATCH_METADATA_FILE)
        return Version(metadata["first"], batch_numbers[-1], metadata["progress"])

    def exists(self) -> bool:
        """Return whether the table has imported data or a committed batch."""
        return bool(self.imported or self.folder.numbers())

    def read(
        self, version: Version | None = None, after: int = -1, numbered: bool = False
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally only batches later than ``after``.

        If ``numbered`` is set, add a ``batch`` column with each row's batch number.
        """
        version = version or self.version()
        return self._scan(
            range(max(version.first, after + 1), version.last + 1), ROWS, numbered
        )

    def set_aside(self, version: Version | None = None, after: int = 0) -> DataFrame:
        """Read the rows quarantined for violating not-null constraints, including the ``spec.remarks`` columns."""
        version = version or self.version()
        return self._scan(
            range(max(version.first, after + 1, 1), version.last + 1), SET_ASIDE
        )

    def stream(self, after: int = -1) -> DataFrame:
        """Read the table as an append-only stream: its current rows, then every later batch."""
        start_batch = max(self.version().first, after + 1)
        df = stream_parquet(
            self.spark,
            f"{self.folder.path}/[0-9]*/part={ROWS}",
            self.spec,
            PORTION_BYTES,
        )
        if start_batch > 1:
            df = df.filter(_batch_number() >= start_batch)
        if self.imported:
            imported_df = stream_parquet(
                self.spark, self.imported, self.spec, PORTION_BYTES
            )
            df = df.unionByName(imported_df.filter(lit(start_batch == 0)))
        return df

    def append(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        seen: Version | None = None,
    ) -> DataFrame:
        """Commit ``df`` and the writer's ``progress`` as one batch, and return the written rows.

        Raises :class:`ConcurrentWriteError` if the table is no longer at the expected version ``seen``.
        """
        return self._write(df, seen or self.version(), progress or {}, anew=False)

    def replace(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        seen: Version | None = None,
    ) -> DataFrame:
        """Like :meth:`append`, but overwrite the table with ``df``."""
        return self._write(df, seen or self.version(), progress or {}, anew=True)

    def extend(
        self, get_new_rows: Callable[[DataFrame], DataFrame], unit: str | None = None
    ) -> DataFrame:
        """Append and return the rows that ``get_new_rows`` computes from the existing rows.

        On a write conflict the rows are recomputed, so an insert-if-absent never creates duplicates.
        Set ``unit`` to a column name if rows can conflict only when they share a value in that column.
        The staged rows are then committed as they are, provided the other writer added none of their values.
        """
        return self._derive(get_new_rows, False, unit)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Like :meth:`extend`, but overwrite the table with the result of ``transform``."""
        return self._derive(transform, True)

    def prepare_replacement(
        self, df: DataFrame, staging_dir: Folder, seen: Version
    ) -> Folder:
        """Stage an overwrite with ``df``. Renaming ``staging_dir`` to the returned directory commits it."""
        self._fill(staging_dir, df, even_if_empty=True)
        staging_dir.write_note(
            BATCH_METADATA_FILE,
            _build_batch_metadata(Version(seen.last + 1, seen.last + 1, seen.progress)),
        )
        self.folder.create()
        return self._batch(seen.last + 1)

    def summarize(
        self, source: "Table", build_summary: Callable[[Version, int], DataFrame]
    ) -> DataFrame:
        """Incrementally summarize the new batches of the large table ``source``; return the full summary table.

        ``build_summary`` receives the arguments to pass to :meth:`read` to select those batches.
        """
        source_version = source.version()
        while True:
            target_version = self.version()
            last_processed = target_version.progress.get(
                source.spec.name, -1 if source.imported else 0
            )
            if last_processed >= source_version.last:
                return self.read(target_version)
            write = (
                self.replace if last_processed < source_version.first else self.append
            )
            with suppress(ConcurrentWriteError):
                write(
                    build_summary(source_version, last_processed),
                    {source.spec.name: source_version.last},
                    target_version,
                )
                self.compact()

    def compact(self, max_batches: int = MAX_BATCHES) -> None:
        """Compact the table into one batch if it exceeds ``max_batches``. A stream would see all rows as new."""
        version = self.version()
        if version.last - version.first >= max_batches:
            with suppress(ConcurrentWriteError):
                self.replace(
                    self.read(version).unionByName(self.set_aside()), seen=version
                )

    def superseded(self) -> list[str]:
        """Return the paths of superseded batches, which a retention policy can delete."""
        first_batch = self.version().first
        return [
            self._batch(batch_number).path
            for batch_number in self.folder.numbers()
            if batch_number < first_batch
        ]

    def _derive(
        self,
        transform: Callable[[DataFrame], DataFrame],
        anew: bool,
        unit: str | None = None,
    ) -> DataFrame:
        while True:
            version = self.version()
            with suppress(ConcurrentWriteError):
                return self._write(
                    transform(self.read(version)), version, {}, anew, unit
                )

    def _write(
        self,
        df: DataFrame,
        seen: Version,
        progress: Progress,
        anew: bool,
        unit: str | None = None,
    ) -> DataFrame:
        with self.folder.draft() as staging_dir:
            if not self._fill(staging_dir, df, even_if_empty=anew or bool(progress)):
                return self._scan((), ROWS)
            while True:
                batch_number = seen.last + 1
                try:
                    self._publish(
                        staging_dir,
                        Version(
                            batch_number if anew else seen.first,
                            batch_number,
                            seen.progress | progress,
                        ),
                    )
                    return self._scan([batch_number], ROWS)
                except ConcurrentWriteError:
                    seen = self.version()
                    # A metadata file means a rename was already attempted, so the staged files may have moved.
                    is_intact = (
                        staging_dir.exists()
                        and not (staging_dir / BATCH_METADATA_FILE).exists()
                    )
                    if not (
                        unit
                        and is_intact
                        and self._are_disjoint(
                            staging_dir, range(batch_number, seen.last + 1), unit
                        )
                    ):
                        raise

    def _fill(self, staging_dir: Folder, df: DataFrame, even_if_empty: bool) -> bool:
        """Stage a batch's valid and quarantined partitions, and return whether it should be committed."""
        partition_col = when(any_null(self.spec.not_null), SET_ASIDE).otherwise(ROWS)
        writer = (
            conform_to_schema(df, self._spec_of(SET_ASIDE))
            .withColumn("part", partition_col)
            .write
        )
        writer.options(**self.spec.write_options).partitionBy("part").parquet(
            staging_dir.path
        )
        partition_dirs = [staging_dir / f"part={name}" for name in (ROWS, SET_ASIDE)]
        if not (
            even_if_empty
            or any(partition_dir.exists() for partition_dir in partition_dirs)
        ):
            return False
        for partition_dir in partition_dirs:
            partition_dir.create()
        return True

    def _are_disjoint(
        self, staging_dir: Folder, batch_numbers: Iterable[int], key_column: str
    ) -> bool:
        def read_keys(*batch_dirs: Folder) -> DataFrame:
            paths = (
                f"{batch_dir.path}/part={partition}"
                for batch_dir in batch_dirs
                for partition in (ROWS, SET_ASIDE)
            )
            return (
                self.spark.read.schema(self.spec.ddl).parquet(*paths).select(key_column)
            )

        return (
            read_keys(staging_dir)
            .join(read_keys(*map(self._batch, batch_numbers)), key_column, "left_semi")
            .isEmpty()
        )

    def _publish(self, staging_dir: Folder, version: Version) -> None:
        """Commit the staged batch by renaming it, then read back the metadata to detect a write conflict."""
        metadata = _build_batch_metadata(version)
        batch_dir = self._batch(version.last)
        if not batch_dir.exists():
            staging_dir.write_note(BATCH_METADATA_FILE, metadata)
            staging_dir.rename_to(batch_dir)
        if batch_dir.read_note(BATCH_METADATA_FILE) != metadata:
            raise ConcurrentWriteError(
                f"Batch {version.last} of {self.spec.name} was published by another writer"
            )
        log.info("Published batch %d of %s", version.last, self.spec.name)

    def _batch(self, batch_number: int) -> Folder:
        return self.folder / f"{batch_number:06d}"

    def _spec_of(self, partition: str) -> TableSpec:
        return (
            replace(self.spec, columns=self.spec.columns | self.spec.remarks)
            if partition == SET_ASIDE
            else self.spec
        )

    def _scan(
        self, batch_numbers: Iterable[int], partition: str, numbered: bool = False
    ) -> DataFrame:
        paths = [
            f"{self._batch(number).path}/part={partition}" if number else self.imported
            for number in batch_numbers
        ]
        if not any(paths):
            # limit(0) marks the relation as empty, so the optimizer can eliminate joins with it on the initial load.
            empty_df = conform_to_schema(
                self.spark.range(0), self._spec_of(partition)
            ).limit(0)
            return (
                empty_df.withColumn("batch", lit(0).cast("bigint"))
                if numbered
                else empty_df
            )
        df = self.spark.read.schema(self._spec_of(partition).ddl).parquet(
            *filter(None, paths)
        )
        return df.withColumn("batch", _batch_number()) if numbered else df


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast the columns of ``spec`` by name, filling missing columns with null."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    casts = (
        f"cast({quoted_columns.get(name, 'null')} as {data_type}) as `{name}`"
        for name, data_type in spec.columns.items()
    )
    return df.selectExpr(*casts)


def any_null(columns: Sequence[str]) -> Column:
    return expr(" or ".join(f"`{name}` is null" for name in columns) or "false")


def stream_parquet(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, directory or directory glob, optionally limiting the size of each micro-batch."""
    parent, _, name = path.rpartition("/")
    # Using a glob allows the path to be a single file or to not exist yet.
    pattern = f"{parent}/{{{name}}}" if parent else f"{{{name}}}"
    rate_limit_options = (
        {"maxBytesPerTrigger": max_bytes_per_trigger} if max_bytes_per_trigger else {}
    )
    return (
        spark.readStream.schema(spec.ddl)
        .options(**UNLIMITED_FILE_AGE_OPTIONS, **rate_limit_options)
        .parquet(pattern)
    )


def _build_batch_metadata(version: Version) -> dict:
    return {
        "writer": uuid.uuid4().hex,
        "first": version.first,
        "progress": version.progress,
    }


def _batch_number() -> Column:
    digits = regexp_extract("_metadata.file_path", rf"/(\d+)/part={ROWS}/[^/]+$", 1)
    return coalesce(digits.try_cast("bigint"), lit(0))
