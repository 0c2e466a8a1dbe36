"""Deterministic id generation for new rows, without a counter shared across tasks."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chatloom.operators.ordering import position, with_running_aggregates
from chatloom.sources.store import Transaction

MAX_ID = 2**63 - 1
# Sequential ids never get this high, so dangling references beyond it cannot cause collisions.
MAX_REFERENCED_ID = 2**62


def get_max_id(df: DataFrame, *references: DataFrame) -> int:
    """Return the highest id in ``df`` or in references to it, with a minimum of 0.

    ``references`` are single-column DataFrames of foreign keys, which may point to missing rows.
    Including them prevents a new row from matching a dangling reference.
    """
    foreign_keys = [
        ids.toDF("id").filter(col("id") < MAX_REFERENCED_ID) for ids in references
    ]
    used_ids = reduce(DataFrame.union, foreign_keys, df.select("id"))
    return max(0, used_ids.agg(F.max("id")).first()[0] or 0)


def with_new_ids(df: DataFrame, key: str, offset: int, id_col: str = "id") -> DataFrame:
    """Assign ids from ``offset + 1`` to a materialized DataFrame, ordered by the unique ``key``."""
    return _assign_sequential_ids(df, key, offset, id_col)[0]


def with_next_ids(store: Transaction, table: str, df: DataFrame, key: str) -> DataFrame:
    """Assign ids like ``with_new_ids``, starting after the highest id ever used in ``table``.

    Only the first call reads the table. Later calls use the high-water mark kept in the store.
    """
    counter = f"{table}.id"
    if counter not in store.counters:
        store.counters[counter] = get_max_id(store.read(table)) if table in store else 0
    numbered, store.counters[counter] = _assign_sequential_ids(
        df, key, store.counters[counter], "id"
    )
    return numbered


def _assign_sequential_ids(
    df: DataFrame, key: str, offset: int, id_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with sequential ids, and the last id assigned."""
    n_rows = df.count()
    if offset + n_rows > MAX_ID:
        raise OverflowError(f"there are not enough ids left above {offset}")
    ranked = with_running_aggregates(
        df, [], [key], n_rows=n_rows, **{id_col: position()}
    )
    return ranked.withColumn(id_col, col(id_col) + offset), offset + n_rows
