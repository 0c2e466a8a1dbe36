"""Resolve slug claims in parallel, with the same result as applying them sequentially.

A claim requests a ``slug`` for a ``room_id`` at sequence number ``turn``. It is granted unless
another room holds the slug at that point, and a granted claim releases the room's previous slug.
An outcome can therefore depend on an arbitrarily long chain of earlier claims.

Two passes alternate. The first uses running aggregates to resolve claims that no unresolved claim
can affect, which handles hot slugs and rooms. The second splits the remaining claims into connected
components that share no slug or room, and replays a bounded number of the earliest claims in each.
Nearly all components are tiny, so one pass of each kind is usually enough.
"""

from collections.abc import Iterator
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from chatloom.operators.graphs import connected_components
from chatloom.operators.ordering import (
    preceding_max,
    preceding_min,
    position,
    preceding_value,
    with_running_aggregates,
)
from chatloom.session import task_rows
from chatloom.sources.scratch import materialize

NEVER = 2**63 - 1

_CLAIM = ["turn", "room_id", "slug"]


def resolve_claims(claims: DataFrame) -> DataFrame:
    """Resolve all open claims, i.e. those where ``granted`` is null.

    Open claims must have distinct, positive turns. Initial slug assignments are granted claims at
    turn 0, and a granted claim on a null slug permanently releases the room's slug.
    """
    is_open = col("granted").isNull()
    claims = materialize(claims.select(*_CLAIM, "granted"))
    resolvers = cycle([_resolve_independent_claims, _resolve_claims_in_order])
    while not claims.filter(is_open).isEmpty():
        open_or_granted = claims.filter(is_open | col("granted"))
        updated_claims = next(resolvers)(
            _with_claim_context(open_or_granted).filter(is_open)
        )
        claims = materialize(claims.filter(~is_open).unionByName(updated_claims))
    return claims


def _with_claim_context(claims: DataFrame) -> DataFrame:
    """Add each claim's known ownership bounds and aggregates over earlier claims on its slug.

    If granted, a claim holds its slug until a turn between ``safe_until`` and ``until``.
    """
    turn = col("turn")
    room_id = col("room_id")
    granted = col("granted")
    claims_with_bounds = with_running_aggregates(
        claims,
        ["room_id"],
        ["turn"],
        descending=True,
        safe_until=preceding_min(turn),
        until=preceding_min(when(granted, turn)),
    ).fillna(NEVER, ["safe_until", "until"])
    return with_running_aggregates(
        materialize(claims_with_bounds.filter(col("slug").isNotNull())),
        ["slug"],
        ["turn"],
        holder=preceding_value(
            when(granted, struct(room_id, turn, "safe_until", "until"))
        ),
        contested_until=preceding_max(col("until")),
        lowest_rival=preceding_min(room_id),
        highest_rival=preceding_max(room_id),
    )


def _resolve_independent_claims(open_claims: DataFrame) -> DataFrame:
    """Resolve claims that depend on no other open claim. ``granted`` stays null for the rest."""
    turn, room_id = col("turn"), col("room_id")
    is_blocked = col("holder.safe_until") > turn
    is_available = coalesce(col("contested_until") <= turn, lit(True))
    is_only_claimant = (col("lowest_rival") == room_id) & (
        col("highest_rival") == room_id
    )
    granted = when(is_blocked, False).when(is_available | is_only_claimant, True)
    return open_claims.select(*_CLAIM, granted.alias("granted"))


def _resolve_claims_in_order(open_claims: DataFrame) -> DataFrame:
    """Resolve the earliest claims per connected component. ``granted`` stays null for the rest."""
    open_claims = materialize(open_claims)
    room_id = col("room_id")
    # Rooms and slugs hash into the same node id space. A collision only merges two components.
    slug_node = xxhash64("slug")
    room_nodes = array(xxhash64(room_id), xxhash64(coalesce("holder.room_id", room_id)))
    edges = open_claims.select(slug_node.alias("a"), explode(room_nodes).alias("b"))
    claims_with_component = materialize(
        open_claims.withColumn("node", slug_node)
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    ranked = with_running_aggregates(
        claims_with_component, ["component"], ["turn"], place=position()
    )
    is_within_limit = col("place") <= task_rows(open_claims.sparkSession)
    deferred_claims = ranked.filter(~is_within_limit).select(*_CLAIM, "granted")
    return _play_through(ranked.filter(is_within_limit)).unionByName(deferred_claims)


def _play_through(claims: DataFrame) -> DataFrame:
    """Resolve claims sequentially. They must be the earliest open claims in their components."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        component = None
        grant_by_slug = {}
        last_turn_by_room = {}
        for batch in batches:
            granted_flags = []
            for claim in batch.to_pylist():
                if claim["component"] != component:
                    component = claim["component"]
                    grant_by_slug = {}
                    last_turn_by_room = {}
                grants = filter(
                    None, (claim["holder"], grant_by_slug.get(claim["slug"]))
                )
                holder = max(grants, key=lambda grant: grant["turn"], default=None)
                granted = (
                    holder is None
                    or holder["room_id"] == claim["room_id"]
                    or holder["until"] < claim["turn"]
                    or holder["turn"] < last_turn_by_room.get(holder["room_id"], 0)
                )
                if granted:
                    grant_by_slug[claim["slug"]] = claim
                    last_turn_by_room[claim["room_id"]] = claim["turn"]
                granted_flags.append(granted)
            yield batch.select(_CLAIM).append_column(
                "granted", pa.array(granted_flags, pa.bool_())
            )

    return (
        claims.select(*_CLAIM, "component", "until", "holder")
        .repartition("component")
        .sortWithinPartitions("component", "turn")
        .mapInArrow(
            resolve_partition,
            "turn bigint, room_id bigint, slug string, granted boolean",
        )
    )
