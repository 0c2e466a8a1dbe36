"""Intermediate tables, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chatloom.session import settings
from chatloom.sources.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_WRITE_OPTIONS = {
    # Dictionary encoding can make a large, repetitive table look small enough to broadcast.
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Delete shuffle files once the table is written instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Tasks fall back to sorting at this many open files. A boolean partition column stays below it.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
# Half the Parquet default, so two open files buffer no more than one default-sized row group.
_SPLIT_ROW_GROUP_BYTES = 64 * 2**20

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It may be unset only in local mode, which falls back to the system temp directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, valid until the application or scratch scope ends."""
    folder = _scoped_folder.get()
    if folder is None:
        checkpoint_dir = get_checkpoint_dir(spark)
        key = (spark.sparkContext.applicationId, checkpoint_dir)
        if key not in _application_folders:
            _application_folders[key] = TemporaryFolder(spark, checkpoint_dir)
        folder = _application_folders[key]
    return f"{folder.path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Useful for long-running applications."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(
    df: DataFrame,
    read_session: SparkSession | None = None,
    *,
    split_by: str | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``read_session`` if given.

    This truncates the lineage, like a checkpoint. Parquet also provides column pruning, row
    counts from file footers, and accurate size statistics for the planner.

    ``split_by`` names a boolean column to partition by, so filters on it get partition pruning.
    """
    path = new_scratch_path(df.sparkSession)
    read_session = read_session or df.sparkSession
    if split_by is None:
        return _write_and_reload(df, path, read_session)
    return _write_partitioned_and_reload(df, path, read_session, split_by)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_reload(compute(), path, spark)


def _write_and_reload(
    df: DataFrame, path: str, read_session: SparkSession
) -> DataFrame:
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_WRITE_OPTIONS).parquet(path)
    return read_session.read.schema(df.schema).parquet(path)


def _write_partitioned_and_reload(
    df: DataFrame, path: str, read_session: SparkSession, partition_col: str
) -> DataFrame:
    writer = df.write.options(**_WRITE_OPTIONS).partitionBy(partition_col)
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF | _CONCURRENT_WRITERS_CONF):
        writer.option("parquet.block.size", _SPLIT_ROW_GROUP_BYTES).parquet(path)
    return read_session.read.schema(df.schema).parquet(path).select(df.columns)
