"""Tests that streaming output is independent of micro-batching, arrival order and restarts.

Message content and passwords are synthetic test data.
"""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chatloom.jobs import JOBS
from chatloom.sources.schemas import get_column_names
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Store
from chatloom.streaming import runner, sql
from chatloom.streaming.browsing import stream_site_visits
from chatloom.streaming.membership import stream_fanout, stream_membership
from chatloom.streaming.messages import stream_delete_cascade, stream_ingest
from chatloom.streaming.registration import stream_user_register
from chatloom.streaming.runner import TriggerConfig
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_sql,
    at,
    event,
    make_frame,
    collect_sorted_rows,
    user,
    write_tables,
)

# Only registration depends on arrival order: a username goes to the first signup that claims it.
STREAMING_JOBS = [
    name
    for name in JOBS
    if hasattr(sql, name.upper()) and name != "stream_user_register"
]
LOG_TIMESTAMP_COLUMNS = {
    "frames": "received_at",
    "conn_events": "ts",
    "requests": "ts",
    "signups": "submitted_at",
    "delete_requests": "requested_at",
}


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "input",
        rooms=[(1, "Lobby", "lobby")],
        users=[user(1, "ann")],
        messages=[(50, 1, 1, "old", at(-99))],
    )


def read_output_rows(spark, output_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read a table's folders directly as Parquet and return the sorted rows."""
    folders = Store(spark, output_dir).snapshot().folders(table)
    return collect_sorted_rows(spark.read.parquet(*folders), *columns)


@pytest.mark.parametrize("arrival", ["shuffled", "middle last"])
@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_independent_of_batching_and_restarts(
    spark, tmp_path, output_dir, name, arrival
):
    tables = generate_edge_case_tables(seed=1)
    batches = [{}, {}, {}]
    for log, timestamp_col in LOG_TIMESTAMP_COLUMNS.items():
        rows = tables.pop(log)
        if arrival == "middle last":
            rows.sort(key=lambda row: row[get_column_names(log).index(timestamp_col)])
        chunk_size = len(rows) // 3
        # Overlap the chunks so that some rows are duplicated in a later batch.
        chunks = (
            rows[: chunk_size + 1],
            rows[2 * chunk_size :],
            rows[chunk_size : 2 * chunk_size + 1],
        )
        for batch, chunk in zip(batches, chunks, strict=True):
            batch[log] = chunk

    data_dir = write_tables(tmp_path / "input", **tables, **batches[0])
    JOBS[name](spark, data_dir, output_dir)
    for batch in batches[1:]:
        for log, rows in batch.items():
            add_file(data_dir, log, rows)
    result = JOBS[name](spark, data_dir, output_dir, TriggerConfig(files_per_batch=1))

    assert Store(spark, output_dir).version() == 3
    reference_sql = getattr(sql, name.upper())
    if name == "stream_ingest":
        # IDs are assigned per micro-batch, so their values depend on arrival order.
        ids = [
            new_id
            for (new_id,) in collect_sorted_rows(result.filter("status = 'ok'"), "id")
        ]
        assert len(set(ids)) == len(ids) and min(ids) > max(tables["messages"])[0]
        result, reference_sql = (
            result.drop("id"),
            f"SELECT * EXCLUDE (id) FROM ({reference_sql})",
        )
    assert assert_matches_sql(result, data_dir, reference_sql) > 0


def test_ingest_is_exactly_once_on_crash_before_or_after_publish(
    spark, data_dir, output_dir, monkeypatch
):
    add_file(
        data_dir,
        "frames",
        [
            make_frame(1, 0, "hi"),
            make_frame(2, 1, "hi"),
            make_frame(3, 2, "hi", "ghost"),
        ],
    )
    original_publish = Store.publish
    for is_published in (False, True):

        def crash(*args, is_published=is_published):
            if is_published:
                original_publish(*args)
            raise ConnectionError("lost")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Store, "publish", crash)
            stream_ingest(spark, data_dir, output_dir)

    result = stream_ingest(spark, data_dir, output_dir)
    assert collect_sorted_rows(result, "frame_id", "id") == [
        (1, 51),
        (2, 52),
        (3, None),
    ]
    store = Store(spark, output_dir)
    assert collect_sorted_rows(store.read("messages"), "id", "content") == [
        (50, "old"),
        (51, "hi"),
        (52, "hi"),
    ]
    assert collect_sorted_rows(store.read("rejected_frames")) == [
        (*make_frame(3, 2, "hi", "ghost"), "unknown_user")
    ]


def test_later_frames_resolve_newly_added_users_and_rooms(spark, data_dir, output_dir):
    add_file(data_dir, "frames", [make_frame(2, 0, "early", "bob", "dev")])
    stream_ingest(spark, data_dir, output_dir)
    add_file(data_dir, "users", [user(2, "bob")])
    add_file(data_dir, "rooms", [(2, "Dev", "dev")])
    add_file(
        data_dir,
        "frames",
        [
            make_frame(2, 0, "early", "bob", "dev"),
            make_frame(1, 5, "later", "bob", "dev"),
        ],
    )
    result = stream_ingest(spark, data_dir, output_dir)
    assert collect_sorted_rows(result, "frame_id", "status") == [
        (1, "ok"),
        (2, "unknown_user"),
    ]


def test_restart_preserves_membership_without_duplicate_writes(
    spark, data_dir, tmp_path
):
    changes_dir = str(tmp_path / "changes")
    deliveries_dir = str(tmp_path / "deliveries")
    batches = [
        ([event("a", "connect", 0), event("b", "connect", 1)], [make_frame(1, 1, "é")]),
        (
            [event("a", "connect", 0), event("b", "disconnect", 5)],
            [make_frame(1, 1, "é"), make_frame(2, 5, "")],
        ),
    ]
    for events, frames in batches:
        add_file(data_dir, "conn_events", events)
        add_file(data_dir, "frames", frames)
        changes = stream_membership(spark, data_dir, changes_dir)
        stream_fanout(spark, data_dir, deliveries_dir)

    assert collect_sorted_rows(changes, "ts", "n_members") == [
        (at(0), 1),
        (at(1), 2),
        (at(5), 1),
    ]
    assert len(read_output_rows(spark, changes_dir, "membership_changes")) == 3
    deliveries = Store(spark, deliveries_dir).read("deliveries")
    first_payload, second_payload = (
        json.dumps({"message": m, "username": "ann", "room": "lobby"})
        for m in ("é", "")
    )
    assert collect_sorted_rows(deliveries, "frame_id", "channel_id", "payload") == [
        (1, "a", first_payload),
        (1, "b", first_payload),
        (2, "a", second_payload),
    ]
    assert len(read_output_rows(spark, deliveries_dir, "deliveries")) == 3


def test_late_events_emit_corrections_without_duplicates(spark, data_dir, tmp_path):
    changes_dir = str(tmp_path / "changes")
    deliveries_dir = str(tmp_path / "deliveries")
    add_file(
        data_dir, "frames", [make_frame(1, 6, "early"), make_frame(2, 20, "later")]
    )
    for action, seconds, expected_ids in [
        ("connect", 10, [2]),
        ("connect", 5, [1, 2]),
        ("disconnect", 7, [1, 2]),
        ("disconnect", 12, [1]),
        ("connect", 15, [1, 2]),
    ]:
        add_file(data_dir, "conn_events", [event("a", action, seconds)])
        changes = stream_membership(spark, data_dir, changes_dir)
        assert_matches_sql(changes, data_dir, sql.STREAM_MEMBERSHIP)
        deliveries = stream_fanout(spark, data_dir, deliveries_dir)
        assert collect_sorted_rows(deliveries, "frame_id") == [
            (frame_id,) for frame_id in expected_ids
        ]

    change_times = read_output_rows(spark, changes_dir, "membership_changes", "ts")
    assert change_times == [(at(seconds),) for seconds in (5, 7, 10, 12, 15)]
    assert read_output_rows(spark, deliveries_dir, "deliveries", "frame_id") == [
        (1,),
        (2,),
    ]
    corrections = read_output_rows(
        spark, deliveries_dir, "deliveries_corrections", "frame_id", "step"
    )
    assert corrections == [(2, -1), (2, 1)]


@pytest.mark.parametrize(
    ("name", "table", "n_keys"),
    [
        ("stream_membership", "membership_changes", 1),
        ("stream_fanout", "deliveries", 2),
        ("stream_room_rates", "room_rates", 1),
        ("stream_flood_alerts", "flood_alerts", 6),
        ("stream_site_visits", "visits", 1),
        ("stream_page_to_socket", "page_sockets", 2),
    ],
)
def test_late_row_recomputes_only_affected_keys(
    spark, data_dir, output_dir, monkeypatch, name, table, n_keys
):
    def append_logs(record_ids: range) -> None:
        times = {record_id: record_id // 20 * 86400 for record_id in record_ids}
        add_file(data_dir, "frames", [make_frame(n, t, "hi") for n, t in times.items()])
        add_file(
            data_dir,
            "conn_events",
            [event(str(n), "connect", t) for n, t in times.items()],
        )
        add_file(
            data_dir,
            "requests",
            [(n, str(n // 2), at(t), "/rooms/a/") for n, t in times.items()],
        )

    def materialize_and_count(batch, reader):
        updates = materialize(batch, reader)
        update_counts.append(updates.count())
        return updates

    append_logs(range(1, 80))
    JOBS[name](spark, data_dir, output_dir)
    initial_folders = set(Store(spark, output_dir).snapshot().folders(table))
    update_counts = []
    append_logs(range(1))
    monkeypatch.setattr(runner, "materialize", materialize_and_count)
    result = JOBS[name](spark, data_dir, output_dir)
    assert_matches_sql(result, data_dir, getattr(sql, name.upper()))
    rewritten = initial_folders - set(
        Store(spark, output_dir).snapshot().folders(table)
    )
    assert update_counts == [n_keys] and {
        Path(folder).name for folder in rewritten
    } <= {"day=2025-04-08"}


def test_later_deletion_rewrites_only_affected_day_partitions(
    spark, data_dir, output_dir
):
    add_file(data_dir, "users", [user(2, "bob")])
    add_file(
        data_dir,
        "messages",
        [(51, 1, 2, "goes", at(86400)), (52, 1, 1, "stays", at(86400))],
    )
    stream_delete_cascade(spark, data_dir, output_dir)
    day1_folder, _ = Store(spark, output_dir).snapshot().folders("messages")
    add_file(data_dir, "delete_requests", [(1, None, 2, at(0))])
    stream_delete_cascade(spark, data_dir, output_dir)
    assert day1_folder in Store(spark, output_dir).snapshot().folders("messages")
    assert read_output_rows(spark, output_dir, "messages", "id") == [(50,), (52,)]
    assert read_output_rows(spark, output_dir, "users", "id") == [(1,)]


def test_processing_time_trigger_keeps_ingesting_new_files(spark, data_dir, output_dir):
    output = Store(spark, output_dir)

    def wait_for_version(version: int) -> None:
        deadline = time.monotonic() + 120
        while output.version() < version and not future.done():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_ingest, spark, data_dir, output_dir, TriggerConfig(every="1 second")
        )
        try:
            wait_for_version(1)
            add_file(data_dir, "frames", [make_frame(1, 0, "live")])
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(future.result(), "id", "content") == [(51, "live")]


def test_late_request_merges_two_visits(spark, data_dir, output_dir):
    add_file(
        data_dir, "requests", [(n, "k", at(n * 1800), "/") for n in (-9, -2, -1, 0, 2)]
    )
    assert stream_site_visits(spark, data_dir, output_dir).count() == 3
    add_file(data_dir, "requests", [(1, "k", at(1800), "/rooms/")])
    assert collect_sorted_rows(stream_site_visits(spark, data_dir, output_dir)) == [
        ("k", at(-16200), at(-16200), 1, 1),
        ("k", at(-3600), at(3600), 5, 2),
    ]


def test_earliest_pending_signup_is_accepted_and_never_revoked(
    spark, data_dir, output_dir
):
    password = "vault-Kiwi-77"  # Dummy password for this test.
    for pending_signups in (
        [(1, "CAT", 9), (2, "Cat", 5)],
        [(2, "Cat", 5), (3, "cat", 1)],
    ):
        for signup_id, username, seconds in pending_signups:
            add_file(
                data_dir,
                "signups",
                [(signup_id, username, password, password, at(seconds))],
            )
        stream_user_register(
            spark, data_dir, output_dir, TriggerConfig(files_per_batch=1)
        )
        assert read_output_rows(spark, output_dir, "users", "id", "username") == [
            (1, "ann"),
            (3, "Cat"),
        ]
    store = Store(spark, output_dir)
    rejected = collect_sorted_rows(
        store.read("rejected_signups"), "signup_id", "errors"
    )
    assert rejected == [(1, "username_taken"), (3, "username_taken")]
    assert all(
        password not in str(collect_sorted_rows(store.read(table)))
        for table in store.snapshot()
    )


def test_late_file_with_old_modification_time_is_processed(spark, data_dir, output_dir):
    stream_site_visits(spark, data_dir, output_dir)
    add_file(data_dir, "requests", [(1, "k", at(0), "/")])
    os.utime(f"{data_dir}/requests.parquet/1.parquet", (0, 0))
    assert stream_site_visits(spark, data_dir, output_dir).count() == 1


def test_empty_source_directory_produces_empty_output(spark, tmp_path):
    Path(tmp_path, "conn_events.parquet").mkdir()
    assert stream_membership(spark, str(tmp_path)).collect() == []
