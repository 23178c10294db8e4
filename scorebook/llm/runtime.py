"""Session utilities for the corpus operators: Spark config, code distribution to workers, and scratch tables."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from scorebook.session import configure
from scorebook.sources.folders import Folder
from scorebook.sources.scratch import materialize, get_shared_folder

# Text lengths vary by up to 1000x, so limit Arrow batches by size in bytes as well as by row count.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_configured_sessions = weakref.WeakSet()


def configure_workers(spark: SparkSession) -> SparkSession:
    """Distribute the library to the session's Python workers and limit their Arrow batch size."""
    if configure(spark).conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")
    sc = spark.sparkContext
    if sc not in _configured_sessions:
        # Store the archive outside any scratch scope, because executors added later also need to fetch it.
        folder = Folder(spark, get_shared_folder(spark))
        name = f"scorebook-{uuid.uuid4().hex}.zip"
        folder.write_file(name, _build_source_archive())
        sc.addPyFile((folder / name).qualified())
        _configured_sessions.add(sc)
    return spark


def materialize_table(
    df: DataFrame, name: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``df`` as a table in the shared folder, with ``settings`` as temporary config overrides.

    Its shuffle files are cleaned up immediately.
    """
    conf = configure(df.sparkSession).conf
    overrides = {_SHUFFLE_CLEANUP: "true", **(settings or {})}
    original_settings = {key: conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            conf.set(key, value)
        return materialize(df, name)
    finally:
        for key, value in original_settings.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def _build_source_archive() -> bytes:
    package_dir = Path(__file__).parents[1]
    if package_dir.parent.is_file():
        return package_dir.parent.read_bytes()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    return buffer.getvalue()
