"""Landing areas for match files awaiting ingestion.

Both source types return one row per file, with ``file_name``, ``load_path``, ``modified_ts`` (UTC),
``file_text`` and ``size_bytes``, as a batch or as a stream.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    regexp_extract,
    substr,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from scorebook.schemas import LANDED_FILES
from scorebook.session import configure
from scorebook.sources.folders import FileEntry, Folder
from scorebook.sources.scratch import new_scratch_path
from scorebook.sources.table import UNLIMITED_FILE_AGE_OPTIONS, stream_parquet

# The two ingestion paths: a polled managed directory and a watched object store directory.
POLLED, WATCHED = "stage", "bucket"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class LandingFolder:
    """Reads JSON files recursively from ``path``, which may be any Hadoop URI such as ``s3a://``.

    File names are relative to ``path``, and a file's top-level directory is its load path. If
    ``load_path`` is set, only that directory is read. Streams process a backlog in micro-batches of
    ``files_per_batch`` files, oldest first, so a restart reprocesses at most one micro-batch.

    Files and directories matching an ``uploading`` pattern are ignored as incomplete uploads. Files larger
    than ``max_file_bytes`` don't fit in a single column value and are returned with a null ``file_text``.
    """

    path: str
    load_path: str | None = None
    files_per_batch: int = 1_000_000
    uploading: tuple[str, ...] = (".*", "*._COPYING_", "_temporary")
    max_file_bytes: int = 2**31 - 2**20

    def read(self, spark: SparkSession) -> DataFrame:
        files = self._files(spark, spark.read)
        skipped_files = self.overlooked(spark)
        return (
            files.unionByName(self.fetch(spark, skipped_files))
            if skipped_files
            else files
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the files visible to Spark's reader, which excludes those listed by :meth:`overlooked`."""
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
        )
        return self._files(spark, reader)

    def overlooked(self, spark: SparkSession) -> list[FileEntry]:
        """List fully uploaded files that Spark skips because they are empty or hidden."""
        folder = Folder(spark, self.path).existing()
        prefix = f"{self.load_path}/" if self.load_path else ""
        if not (folder / prefix).exists():
            return []
        entries = (folder / prefix).overlooked_files(
            lambda name: any(fnmatchcase(name, pattern) for pattern in self.uploading)
        )
        return [entry._replace(name=prefix + entry.name) for entry in entries]

    def fetch(self, spark: SparkSession, entries: Sequence[FileEntry]) -> DataFrame:
        """Return rows for files that Spark skips. Content is read from temporary copies with non-hidden names."""
        scratch_dir = Folder(spark, new_scratch_path(spark, "overlooked"))
        scratch_dir.create()
        for index, entry in enumerate(entries):
            if 0 < entry.size <= self.max_file_bytes:
                (Folder(spark, self.path) / entry.name).copy_to(
                    scratch_dir / str(index)
                )
        indexed_entries = [(str(index), *entry) for index, entry in enumerate(entries)]
        contents = (
            spark.read.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(scratch_dir.path)
        )
        files = spark.createDataFrame(
            indexed_entries, "copy string, name string, length long, millis long"
        ).join(
            contents.select(substring_index("path", "/", -1).alias("copy"), "content"),
            "copy",
            "left",
        )
        content = when(col("length") == 0, lit(b"")).otherwise(col("content"))
        return _to_landing_schema(files, col("name"), col("millis") * 1000, content)

    def _files(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        root = Folder(spark, self.path).existing().qualified()
        # Use a glob pattern so that a load path can be watched before its directory exists.
        pattern = f"{root}/{{{self.load_path}}}" if self.load_path else root
        files = (
            reader.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .load(pattern)
        )
        name = substr("path", lit(len(root.rstrip("/")) + 2))
        modified_micros = unix_micros("modificationTime")
        # Spark does read some hidden names, such as _a=b. Exclude them because overlooked() already lists them.
        files = files.filter(~name.rlike("(^|/)[._]"))
        within_size_limit = col("length") <= self.max_file_bytes
        readable_files = _to_landing_schema(
            files.filter(within_size_limit), name, modified_micros, col("content")
        )
        return readable_files.union(
            _to_landing_schema(
                files.filter(~within_size_limit), name, modified_micros, lit(None)
            )
        )


def _to_landing_schema(
    files: DataFrame, name: Column, modified_micros: Column, content: Column
) -> DataFrame:
    return files.select(
        name.alias("file_name"),
        regexp_extract(name, "^([^/]*)/", 1).alias("load_path"),
        timestamp_add(
            "MICROSECOND", modified_micros, expr("timestamp_ntz '1970-01-01 00:00:00'")
        ).alias("modified_ts"),
        content.cast("string").alias("file_text"),
        col("length").alias("size_bytes"),
    )


@dataclass(frozen=True)
class LandingTable:
    """Reads files packed into a Parquet table, which avoids listing millions of small objects."""

    path: str
    load_path: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._on_path(spark.read.schema(LANDED_FILES.ddl).parquet(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all new rows in one micro-batch, since smaller batches would follow file order, not row timestamps."""
        return self._on_path(stream_parquet(spark, self.path, LANDED_FILES))

    def _on_path(self, files: DataFrame) -> DataFrame:
        files = files.withColumn("size_bytes", octet_length("file_text").cast("bigint"))
        return (
            files.filter(col("load_path") == self.load_path)
            if self.load_path
            else files
        )


Landing = LandingFolder | LandingTable


def open_landing(
    spark: SparkSession, folder: str, load_path: str | None = None
) -> Landing:
    """Return a ``LandingTable`` if ``folder`` contains ``match_files.parquet``, otherwise a ``LandingFolder``."""
    table_dir = Folder(configure(spark), folder) / f"{LANDED_FILES.name}.parquet"
    return (
        LandingTable(table_dir.path, load_path)
        if table_dir.exists()
        else LandingFolder(str(folder), load_path)
    )
