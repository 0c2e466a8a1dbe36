"""Windowed frame counts. State is one row per (room, window) or (socket, window)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from chatloom.functions.clock import utc_day
from chatloom.messaging.frames import with_log_metrics
from chatloom.operators.incremental import upsert
from chatloom.sources.schemas import get_column_names
from chatloom.sources.store import Transaction
from chatloom.streaming.runner import CATCH_UP, TriggerConfig, StreamJob

RATE_WINDOW = "5 minutes"
# A socket is flagged as flooding if it sends at least this many frames in one sliding window.
FLOOD_FRAME_THRESHOLD = 15
FLOOD_WINDOW = "60 seconds"
FLOOD_SLIDE = "10 seconds"


def room_rates(frames: DataFrame) -> DataFrame:
    """Count distinct frames, their sockets and their bytes per room and five-minute window.

    Streaming queries do not support distinct counts. Instead, each frame is exploded into a frame
    row and a socket row, and both kinds are deduplicated in one step before counting.
    """
    is_socket = col("is_socket")
    return (
        frames.withColumn("is_socket", explode(lit([False, True])))
        .select(
            "url_room",
            F.window("received_at", RATE_WINDOW)["start"].alias("window_start"),
            when(is_socket, col("channel_id")).alias("channel_id"),
            when(~is_socket, col("frame_id")).alias("frame_id"),
            when(~is_socket, col("n_bytes")).alias("n_bytes"),
        )
        .dropDuplicates()
        .groupBy("url_room", "window_start")
        .agg(
            count("frame_id").alias("n_frames"),
            count("channel_id").alias("n_channels"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )


def detect_flood_windows(frames: DataFrame) -> DataFrame:
    """Return the sliding windows in which a socket's distinct frame count reaches the threshold."""
    window = F.window("received_at", FLOOD_WINDOW, FLOOD_SLIDE)
    return (
        frames.select("frame_id", "channel_id", "received_at")
        .dropDuplicates(["frame_id"])
        .groupBy("channel_id", window["start"].alias("window_start"))
        .agg(
            count("*").alias("n_frames"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .filter(col("n_frames") >= FLOOD_FRAME_THRESHOLD)
    )


def _upsert_windows(
    store: Transaction, table: str, key: str, windows: DataFrame
) -> None:
    upsert(
        store,
        table,
        utc_day("window_start").alias("day"),
        [key, "window_start"],
        windows,
    )


def stream_room_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain five-minute traffic counts per room, routing frames logged late to ``late_frames``."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    frames = with_log_metrics(job.source("frames"))
    is_late = col("is_late")
    rates = room_rates(frames.filter(~is_late))
    late_frames = (
        frames.filter(is_late)
        .select(get_column_names("frames"))
        .dropDuplicates(["frame_id"])
    )

    def process_batch(store: Transaction, batch: DataFrame) -> None:
        is_frame = col("frame_id").isNotNull()
        store.append("late_frames", batch.filter(is_frame).select(late_frames.columns))
        windows = batch.filter(~is_frame).select(rates.columns)
        _upsert_windows(store, "room_rates", "url_room", windows)

    return job.run(
        rates.unionByName(late_frames, allowMissingColumns=True), process_batch
    ).read("room_rates")


def stream_flood_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Emit alerts for sockets that send too many frames within a minute."""

    def process_batch(store: Transaction, alerts: DataFrame) -> None:
        _upsert_windows(store, "flood_alerts", "channel_id", alerts)

    job = StreamJob(spark, data_dir, output_dir, pace)
    return job.run(detect_flood_windows(job.source("frames")), process_batch).read(
        "flood_alerts"
    )
