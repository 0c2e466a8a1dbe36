"""Skew-tolerant window functions for groups of any size.

A plain window sorts each group in one task, which fails once a single room holds a large share
of all messages. ``with_running_aggregates`` samples its input, range-partitions large groups into
slices of roughly equal size, and runs the window on each slice. The carryover from preceding slices
is broadcast as one aggregated row per slice. The input rows are still shuffled only once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from chatloom.session import get_shuffle_partitions, get_slice_rows
from chatloom.sources.scratch import materialize

# These bound the sample, split points and broadcast carryovers regardless of input size.
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 20
SLICES_PER_PARTITION = 4

_SLICE = "_slice"
_SPLIT_POINTS = "_cuts"


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate whose frame runs from a group's first row to ``frame_end``.

    ``fold`` aggregates both input values and its own partial results. ``merge`` combines the
    carryover from other slices with the result for the current slice; either may be null.
    """

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    frame_end: int = -1
    picks_last: bool = False


def _null_safe_add(carried: Column, own: Column) -> Column:
    return coalesce(carried, lit(0)) + coalesce(own, lit(0))


def total(value: Column) -> RunningAggregate:
    """Return the running sum of ``value`` through the current row, treating nulls as 0."""
    return RunningAggregate(value, F.sum, _null_safe_add, Window.currentRow)


def running_count(condition: Column) -> RunningAggregate:
    """Return the running count of rows matching ``condition`` through the current row."""
    return total(condition.cast("int"))


def position() -> RunningAggregate:
    """Return the 1-based row number within the group, as a bigint."""
    return total(lit(1))


def group_size() -> RunningAggregate:
    """Return the total number of rows in the group."""
    return RunningAggregate(lit(1), F.sum, _null_safe_add, Window.unboundedFollowing)


def preceding_max(value: Column) -> RunningAggregate:
    """Return the maximum ``value`` before the current row."""
    return RunningAggregate(value, F.max, greatest)


def preceding_min(value: Column) -> RunningAggregate:
    """Return the minimum ``value`` before the current row."""
    return RunningAggregate(value, F.min, least)


def preceding_value(value: Column) -> RunningAggregate:
    """Return the last non-null ``value`` before the current row."""
    return RunningAggregate(
        value,
        fold=lambda values: last(values, ignorenulls=True),
        merge=lambda carried, own: coalesce(own, carried),
        picks_last=True,
    )


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column.

    For limits up to 1,000, Spark applies the limit before the shuffle, so no slicing is needed.
    """
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("position", rank).filter(col("position") <= limit)


def with_running_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False,
    n_rows: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, windowed by ``partition_by`` and ``order_by``.

    ``partition_by`` may be empty, and ``order_by`` must be unique within a group. The input should
    be materialized: it is eagerly counted (unless ``n_rows`` is given) and sampled, then reread.
    """
    columns = [name for name in df.columns if name not in aggregates]
    split_points, max_splits = _compute_split_points(
        df, partition_by, order_by, df.count() if n_rows is None else n_rows
    )
    if split_points is None:
        window_keys = partition_by
        carried = dict.fromkeys(aggregates, lit(None))
    else:
        window_keys = [*partition_by, _SLICE]
        carried = {name: col(f"_carried_{name}") for name in aggregates}
        large_groups = _with_slice(
            df, split_points, max_splits, partition_by, order_by, "inner"
        )
        carryovers = _compute_slice_carryovers(
            large_groups, partition_by, order_by, descending, aggregates
        )
        df = _null_safe_join(
            _with_slice(df, split_points, max_splits, partition_by, order_by, "left"),
            carryovers,
            window_keys,
        )

    window = Window.partitionBy(*window_keys).orderBy(
        *map(desc if descending else asc, order_by)
    )
    results = []
    for name, aggregate in aggregates.items():
        frame = window.rowsBetween(Window.unboundedPreceding, aggregate.frame_end)
        slice_result = aggregate.fold(aggregate.value).over(frame)
        results.append(aggregate.merge(carried[name], slice_result).alias(name))
    return df.select(*columns, *results)


def _compute_split_points(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], n_rows: int
) -> tuple[DataFrame | None, int]:
    """Return the sort keys at which to split each large group, and the maximum splits per group."""
    spark = df.sparkSession
    n_slices = min(MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_partitions(spark))
    rows_per_slice = max(get_slice_rows(spark), n_rows // n_slices)
    if n_rows <= rows_per_slice:
        return None, 0

    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample = df.select(*partition_by, struct(*order_by).alias("cut")).sample(
        stride / rows_per_slice, seed=0
    )
    split_points = materialize(
        sample.withColumn(
            "rank", row_number().over(Window.partitionBy(*partition_by).orderBy("cut"))
        )
        .filter(col("rank") % stride == 0)
        .groupBy(*partition_by)
        .agg(sort_array(collect_set("cut")).alias(_SPLIT_POINTS))
    )
    largest_group = (
        split_points.select(size(_SPLIT_POINTS).alias("n_cuts"))
        .orderBy(desc("n_cuts"))
        .first()
    )
    return (split_points, largest_group.n_cuts) if largest_group else (None, 0)


def _null_safe_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast-join a lookup table of at most a few rows per slice, using null-safe equality."""
    key_aliases = {name: f"_bounded_{name}" for name in on}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    joined = df.join(
        broadcast(lookup.withColumnsRenamed(key_aliases)), join_condition, how
    )
    return joined.drop(*key_aliases.values())


def _with_slice(
    df: DataFrame,
    split_points: DataFrame,
    max_splits: int,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Add a slice index, counting split points at or before each row by unrolled binary search."""
    df = (
        _null_safe_join(df, split_points, partition_by, how)
        if partition_by
        else df.withColumn(_SPLIT_POINTS, split_points.scalar())
    )
    df = df.withColumns({_SLICE: lit(0), "_sort_key": struct(*order_by)})
    for bit in reversed(range(max_splits.bit_length())):
        candidate_slice = col(_SLICE) + 2**bit
        should_advance = get(_SPLIT_POINTS, candidate_slice - 1) <= col("_sort_key")
        df = df.withColumn(
            _SLICE, when(should_advance, candidate_slice).otherwise(col(_SLICE))
        )
    return df.drop(_SPLIT_POINTS, "_sort_key")


def _compute_slice_carryovers(
    sliced: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    descending: bool,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """For each slice, compute every aggregate over the other slices in its window frame."""
    last_by = min_by if descending else max_by
    slice_window = Window.partitionBy(*partition_by).orderBy(
        desc(_SLICE) if descending else asc(_SLICE)
    )
    summaries, carryovers = [], []
    for name, aggregate in aggregates.items():
        value = aggregate.value
        summary = col(f"_summary_{name}")
        if aggregate.picks_last:
            partial_result = last_by(value, when(value.isNotNull(), struct(*order_by)))
        else:
            partial_result = aggregate.fold(value)
        if aggregate.frame_end == Window.unboundedFollowing:
            carryover = F.sum(summary).over(Window.partitionBy(*partition_by)) - summary
        else:
            carryover = aggregate.fold(summary).over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        summaries.append(partial_result.alias(f"_summary_{name}"))
        carryovers.append(carryover.alias(f"_carried_{name}"))
    return (
        sliced.groupBy(*partition_by, _SLICE)
        .agg(*summaries)
        .select(*partition_by, _SLICE, *carryovers)
    )
