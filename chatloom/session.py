"""Spark configuration required by the jobs, and the library's own tuning options."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied to the caller's session unless already set.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no statistics, which prevents file skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON allows duplicate keys, including in objects nested inside a frame.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # NumPy needs tens of bytes of working memory for each byte of text in a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # The streaming queries never evict keys, so keep their state on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SLICE_ROWS = "spark.chatloom.sliceRows"
TASK_ROWS = "spark.chatloom.taskRows"


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for the jobs. Without ``master``, spark-submit chooses the cluster."""
    builder = SparkSession.builder.appName("chatloom").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(overrides or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime defaults for any keys not already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a group is not worth splitting across tasks.

    At the default size, sorting the rows in one task is faster than planning their slices.
    """
    return int(spark.conf.get(SLICE_ROWS, "200000"))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a sequential step may hold in one task's memory."""
    return int(spark.conf.get(TASK_ROWS, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
