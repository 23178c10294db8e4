"""Intermediate tables in ``spark.checkpoint.dir``, the folder that all executors share."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scorebook.session import is_local
from scorebook.sources.folders import Folder

SHARED_FOLDER = "spark.checkpoint.dir"

# Spark local property holding the path of a thread's :func:`scratch_scope`. Parallel steps and streams inherit it.
_SCOPE = "scorebook.scratch.scope"


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the scratch directory and read them back.

    The result survives executor loss, has no lineage, and gives the planner accurate size
    statistics, so it is broadcast only if it is small enough.
    """
    path = new_scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_buckets(
    rows: DataFrame, name: str, buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`materialize`, but bucketed by ``keys``, so results with equal bucket counts join without a shuffle.

    The input should already be partitioned the same way, or every task writes one file per bucket. Spark reads
    bucketing metadata only from the catalog, so the table stays registered until the DataFrame is resolved.
    """
    spark = rows.sparkSession
    table_name = f"scorebook_scratch_{uuid.uuid4().hex}"
    path = Folder(spark, new_scratch_path(spark, name)).qualified()
    try:
        rows.write.bucketBy(buckets, *keys).saveAsTable(
            table_name, format="parquet", path=path
        )
        return spark.table(table_name).select(*rows.columns)
    finally:
        spark.sql(f"drop table if exists {table_name}")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the scratch directory."""
    base_dir = spark.sparkContext.getLocalProperty(_SCOPE) or get_shared_folder(spark)
    return f"{base_dir}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store scratch tables created inside the block in a temporary directory that is deleted on exit.

    A job's result may depend on scratch tables, so it must be written or collected inside the block.
    """
    sc = spark.sparkContext
    parent_scope = sc.getLocalProperty(_SCOPE)
    with Folder(spark, get_shared_folder(spark)).draft() as scope_dir:
        sc.setLocalProperty(_SCOPE, scope_dir.path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE, parent_scope)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unconfigured only in local mode."""
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(SHARED_FOLDER, None) or sc.getCheckpointDir():
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scorebook-"))
    return sc.getCheckpointDir()
