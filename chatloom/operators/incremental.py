"""Incremental table updates that handle late, out-of-order and duplicate log records.

State tables are updated by rewriting the affected partitions. Outbound tables, which record what
was sent, are append-only: rows that turn out to be wrong are retracted in a corrections table.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_micros, xxhash64

from chatloom.functions.clock import MAX_TIME_MICROS, micros_to_timestamp
from chatloom.session import get_shuffle_partitions
from chatloom.sources.store import Snapshot, Transaction


@dataclass(frozen=True)
class Period:
    """An inclusive time range in microseconds since the epoch."""

    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> "Period":
        """Return the time range of ``df``, or an empty period if it has no rows."""
        first, last = df.agg(
            F.min(unix_micros(time_col)), F.max(unix_micros(time_col))
        ).first()
        return (
            cls(MAX_TIME_MICROS, -MAX_TIME_MICROS)
            if first is None
            else cls(first, last)
        )

    def onwards(self) -> "Period":
        """Return an open-ended period with the same start."""
        return Period(self.first, MAX_TIME_MICROS)

    def holds(self, time_col: str) -> Column:
        """Return a range predicate on ``time_col`` that is pushed down to the Parquet scan."""
        return col(time_col).between(
            micros_to_timestamp(self.first), micros_to_timestamp(self.last)
        )


def filter_new_records(
    store: Snapshot, table: str, df: DataFrame, key: list[str], time_col: str
) -> DataFrame:
    """Deduplicate ``df`` by ``key`` and drop records that are already in ``table``.

    Duplicates share a timestamp, so only files that overlap the time range of ``df`` are read.
    """
    deduplicated = df.dropDuplicates(key)
    if table not in store:
        return deduplicated
    existing = store.read(table).filter(Period.of(df, time_col).holds(time_col))
    return deduplicated.join(existing, key, "left_anti").select(df.columns)


def hash_partition(store: Transaction, key: str) -> Column:
    """Hash ``key`` to a shard. The shard count is the store's initial shuffle partition count."""
    n_shards = store.counters.setdefault("shards", get_shuffle_partitions(store.spark))
    return pmod(xxhash64(key), lit(n_shards)).alias("shard")


def rewrite_partitions(
    store: Transaction,
    table: str,
    partition: Column,
    affected_rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``transform`` only to the partitions that ``affected_rows`` belong to."""
    values = [
        value
        for (value,) in affected_rows.select(partition.cast("string"))
        .distinct()
        .collect()
    ]
    if values:
        store.replace_partitions(
            table, transform(store.read(table, values)), partition, values
        )


def upsert(
    store: Transaction,
    table: str,
    partition: Column,
    key: list[str],
    updates: DataFrame,
    outdated: DataFrame | None = None,
) -> None:
    """Upsert ``updates`` by ``key``, also deleting existing rows whose key is in ``outdated``."""
    if table not in store:
        store.replace_partitions(table, updates, partition)
        return
    affected_rows = updates if outdated is None else updates.unionByName(outdated)

    def merge_updates(existing: DataFrame) -> DataFrame:
        return updates.unionByName(existing.join(affected_rows, key, "left_anti"))

    rewrite_partitions(store, table, partition, affected_rows, merge_updates)


def record_corrections(
    store: Transaction,
    table: str,
    key: list[str],
    additions: DataFrame,
    retractions: DataFrame,
) -> None:
    """Record the ``additions`` and ``retractions`` that late data causes in an outbound table.

    No row is written twice. ``<table>_corrections`` stores the key with a ``step`` of -1 for a
    retracted row and 1 for a restored one. The last column of ``key`` must be the row's timestamp.
    """
    existing = store.read(table).filter(Period.of(additions, key[-1]).holds(key[-1]))
    restored = additions.join(existing, key, "left_semi").select(
        *key, lit(1).alias("step")
    )
    store.append(
        f"{table}_corrections", restored.union(retractions.select(*key, lit(-1)))
    )
    store.append(table, additions.join(existing, key, "left_anti"))


def read_with_corrections(store: Snapshot, table: str) -> DataFrame:
    """Read an outbound table, excluding rows that remain retracted after all corrections."""
    df = store.read(table)
    if f"{table}_corrections" not in store:
        return df
    corrections = store.read(f"{table}_corrections")
    key = corrections.drop("step").columns
    retractions = (
        corrections.groupBy(key)
        .agg(F.sum("step").alias("step"))
        .filter(col("step") < 0)
    )
    return df.join(retractions, key, "left_anti").select(df.columns)
