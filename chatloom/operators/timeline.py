"""As-of and interval joins.

Joining two logs on a key and filtering on time compares every pair of rows within the key. These
operators instead union both sides into one timeline per key and scan it, so their cost is that
of a sort plus the size of the result. Like ``with_running_aggregates``, they read their inputs
more than once.

Probes and events store their timestamp in a column named ``at``. Apart from that and the join
keys, the two sides must not share column names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when, xxhash64

from chatloom.functions.clock import coalesce_end_time, floor_div
from chatloom.operators.joins import explode_range
from chatloom.operators.ordering import (
    RunningAggregate,
    with_running_aggregates,
    running_count,
)
from chatloom.sources.scratch import materialize

# ``range_join`` joins spans to blocks of this many consecutive events.
EVENTS_PER_BLOCK = 32

_IS_PROBE = "_is_probe"
_IS_END = "_is_end"
_ORDER = ["at", "_side", "_tie"]


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    *,
    inclusive: bool,
    descending: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """For each probe, add aggregates over the earlier events with the same join key.

    With ``descending``, later events are aggregated instead. ``inclusive`` controls whether events
    at the probe's exact timestamp are included. The aggregates also run over probe rows, where
    the event-only columns are null.
    """
    combined = _union_probes_and_events(
        probes, events, inclusive != descending, xxhash64(*events.columns)
    )
    timeline = with_running_aggregates(
        combined, join_keys, _ORDER, descending=descending, **aggregates
    )
    return timeline.filter(_IS_PROBE).select(*probes.columns, *aggregates)


def aggregate_at_bounds(
    spans: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    bounds: tuple[str, str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add ``<name>_at_start`` and ``<name>_at_end``: aggregates over the events before each bound.

    ``bounds`` names the start and end columns. A null end marks an open-ended span.
    ``spans`` must not contain duplicate rows.
    """
    endpoints = aggregate_as_of(
        _explode_bounds(spans, bounds), events, join_keys, inclusive=False, **aggregates
    )
    return _pivot_bounds(endpoints, spans.columns, list(aggregates))


def within_span(name: str) -> Column:
    """Return the change across a span in a running total from ``aggregate_at_bounds``."""
    return (col(f"{name}_at_end") - col(f"{name}_at_start")).alias(name)


def range_join(
    spans: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    bounds: tuple[str, str],
    event_id_col: str,
    **derived: Column,
) -> DataFrame:
    """Join each span to the events with the same join key in the interval ``[start, end)``.

    ``nth`` numbers a span's events from 1, ordered by time and then ``event_id_col``. Events are
    numbered per key, and each span is mapped to a range of sequence numbers. The join then runs on
    small blocks of those numbers, so a hot key is spread across many tasks and a span is joined to
    at most two blocks that it only partly covers.

    The ``derived`` columns are computed once per event, after the sort and before the join.
    """
    combined = _union_probes_and_events(
        _explode_bounds(spans, bounds),
        events,
        events_first=False,
        event_order=col(event_id_col),
    )
    with_counts = with_running_aggregates(
        combined, join_keys, _ORDER, _seen=running_count(~col(_IS_PROBE))
    )
    timeline = materialize(with_counts, split_by=_IS_PROBE)
    seq_num = col("_seen")
    offset = col("_seen_at_start")
    last_seq_num = col("_seen_at_end")
    numbered_events = (
        timeline.filter(~col(_IS_PROBE))
        .select(*events.columns, seq_num)
        .withColumns({"_block": _block_index(seq_num), **derived})
    )
    ranges = _pivot_bounds(timeline.filter(_IS_PROBE), spans.columns, ["_seen"]).filter(
        last_seq_num > offset
    )
    blocks = explode_range(
        ranges, "_block", _block_index(offset + 1), _block_index(last_seq_num)
    )
    pairs = blocks.join(numbered_events, [*join_keys, "_block"]).filter(
        seq_num.between(offset + 1, last_seq_num)
    )
    event_columns = [name for name in events.columns if name not in join_keys]
    return pairs.select(
        *spans.columns, *event_columns, *derived, (seq_num - offset).alias("nth")
    )


def _block_index(seq_num: Column) -> Column:
    return floor_div(seq_num - 1, EVENTS_PER_BLOCK)


def _union_probes_and_events(
    probes: DataFrame, events: DataFrame, events_first: bool, event_order: Column
) -> DataFrame:
    """Union both sides with a total sort order, so rows that share a timestamp can be sliced."""
    is_probe = col(_IS_PROBE)
    tiebreaker = when(is_probe, xxhash64(*probes.columns)).otherwise(event_order)
    return (
        probes.withColumn(_IS_PROBE, lit(True))
        .unionByName(events.withColumn(_IS_PROBE, lit(False)), allowMissingColumns=True)
        .withColumns({"_side": is_probe == events_first, "_tie": tiebreaker})
    )


def _explode_bounds(spans: DataFrame, bounds: tuple[str, str]) -> DataFrame:
    start_col, end_col = bounds
    return spans.withColumn(_IS_END, explode(lit([False, True]))).withColumn(
        "at", when(col(_IS_END), coalesce_end_time(end_col)).otherwise(col(start_col))
    )


def _pivot_bounds(
    endpoints: DataFrame, span_columns: list[str], value_columns: list[str]
) -> DataFrame:
    bound_conditions = {"start": ~col(_IS_END), "end": col(_IS_END)}
    agg_exprs = [
        F.max(when(condition, col(name))).alias(f"{name}_at_{bound}")
        for name in value_columns
        for bound, condition in bound_conditions.items()
    ]
    return endpoints.groupBy(*span_columns).agg(*agg_exprs)
