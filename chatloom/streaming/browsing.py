"""Streaming jobs that sessionize browser requests and match room page loads to socket connects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    explode,
    inline,
    struct,
)

from chatloom.functions.clock import (
    MINUTE,
    micros_between,
    add_micros,
    utc_day,
    window_start,
)
from chatloom.functions.routes import extract_room_slug
from chatloom.operators.incremental import Period, upsert
from chatloom.operators.joins import join_summary
from chatloom.operators.sessions import sessionize
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Transaction
from chatloom.streaming.runner import CATCH_UP, TriggerConfig, StreamJob

MAX_VISIT_GAP = 30 * MINUTE
MAX_CONNECT_DELAY = MINUTE
# Join key between a page load and its socket's connect event.
PAGE_KEY = ["session_key", "slug"]


def sessionize_requests(requests: DataFrame) -> DataFrame:
    """Sessionize each browser's deduplicated requests into visits, split at gaps over 30 minutes."""
    visits = sessionize(
        requests, "session_key", "ts", "request_id", "path", MAX_VISIT_GAP
    )
    return visits.drop("first_id").withColumnsRenamed(
        {"n_events": "n_requests", "n_items": "n_paths"}
    )


def _filter_overlapping(
    df: DataFrame, start_col: str, end_col: str, ranges: DataFrame
) -> DataFrame:
    """Keep rows overlapping their session key's range, from earliest ``since`` to latest ``until``."""
    bounds = ranges.groupBy("session_key").agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    )
    recent = df.filter(Period.of(ranges, "since").onwards().holds(end_col))
    return (
        join_summary(recent, bounds, "session_key")
        .filter((col(end_col) >= col("since")) & (col(start_col) <= col("until")))
        .select(df.columns)
    )


def update_visits(store: Transaction, requests: DataFrame) -> None:
    """Add new requests to ``visits``, recomputing only the visits they could extend or merge.

    Requests are kept in a table rather than the state store, where all requests for a hot key (a
    cookie shared by many browsers, such as the empty one) would end up in a single row.
    """
    requests = store.append("visit_requests", requests)
    affected_visits = None
    if "visits" in store:
        ranges = requests.select(
            "session_key",
            add_micros("ts", -MAX_VISIT_GAP).alias("since"),
            add_micros("ts", MAX_VISIT_GAP).alias("until"),
        )
        affected_visits = materialize(
            _filter_overlapping(store.read("visits"), "started_at", "ended_at", ranges)
        )
        ranges = ranges.union(
            affected_visits.select("session_key", "started_at", "ended_at")
        )
        requests = _filter_overlapping(store.read("visit_requests"), "ts", "ts", ranges)
    day = utc_day("started_at").alias("day")
    key = ["session_key", "started_at"]
    upsert(
        store,
        "visits",
        day,
        key,
        materialize(sessionize_requests(requests)),
        affected_visits,
    )


def match_page_loads(loads: DataFrame, connects: DataFrame) -> DataFrame:
    """Match each page load to the first connect from the same browser and room within a minute.

    State is one row per browser, room and minute. Each connect is also assigned to the previous
    minute, so it is grouped with every load it could match, regardless of arrival order.
    """
    minute = window_start("at", MAX_CONNECT_DELAY)
    candidate_minutes = explode(array(minute, add_micros(minute, -MAX_CONNECT_DELAY)))
    load = struct("at", "request_id")
    connect = struct("at", "channel_id")
    events = loads.select(
        *PAGE_KEY, minute.alias("minute"), load.alias("load")
    ).unionByName(
        connects.select(
            *PAGE_KEY, candidate_minutes.alias("minute"), connect.alias("connect")
        ),
        allowMissingColumns=True,
    )

    def is_within_max_delay(candidate: Column) -> Column:
        return micros_between("at", candidate["at"]).between(0, MAX_CONNECT_DELAY)

    return (
        events.groupBy(*PAGE_KEY, "minute")
        .agg(
            collect_set("load").alias("loads"), collect_set("connect").alias("connects")
        )
        .select(*PAGE_KEY, "connects", inline("loads"))
        .withColumn("first", array_min(F.filter("connects", is_within_max_delay)))
        .withColumn("wait_us", micros_between("at", "first.at"))
        .select(*loads.columns, "first.channel_id", "wait_us")
    )


def update_page_matches(store: Transaction, matches: DataFrame) -> None:
    """Upsert new page loads and updated matches into ``page_sockets``."""
    upsert(store, "page_sockets", utc_day("at").alias("day"), ["request_id"], matches)


def stream_site_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Sessionize the request stream into visits per browser."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    requests = job.source("requests").filter(col("session_key").isNotNull())
    return job.run(requests.dropDuplicates(["request_id"]), update_visits).read(
        "visits"
    )


def stream_page_to_socket(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Match room page loads with the sockets they open, to detect chats that never connected."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    event_time = col("ts").alias("at")
    loads = job.source("requests").select(
        "request_id", "session_key", extract_room_slug("path").alias("slug"), event_time
    )
    connects = (
        job.source("conn_events")
        .filter(col("action") == "connect")
        .select("session_key", col("url_room").alias("slug"), event_time, "channel_id")
    )
    store = job.run(
        match_page_loads(loads.dropna(), connects.dropna()), update_page_matches
    )
    return store.read("page_sockets").select(
        "request_id", "slug", "channel_id", "wait_us"
    )
