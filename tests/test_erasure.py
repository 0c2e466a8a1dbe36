"""Tests for user data erasure against hand-computed expected rows.

Names, session keys and chat messages are synthetic.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chatloom.plans import erasure
from chatloom.plans.erasure import user_log_erasure
from chatloom.plans.sql import USER_LOG_ERASURE
from chatloom.sources.store import Store
from tests.support import (
    assert_matches_sql,
    at,
    make_frame,
    collect_sorted_rows,
    user,
    write_tables,
)


def make_socket_event(channel_id: str, action: str, session_key: str | None) -> tuple:
    return channel_id, "lobby", action, at(0), session_key, at(0)


def make_raw_frame(frame_id: int, payload: str | None, channel_id: str) -> tuple:
    return frame_id, "lobby", at(0), payload, channel_id, at(0)


ROWS_TO_ERASE = {
    "sessions": [
        ("a", 1, at(0), at(9)),
        ("expired", 1, at(-9), at(-5)),
        ("b", 2, at(0), at(9)),
    ],
    "requests": [
        (1, "a", at(1), "/"),
        (1, "a", at(1), "/"),
        (2, "expired", at(1), "/"),
    ],
    "conn_events": [
        make_socket_event("own", "connect", "a"),
        make_socket_event("own", "disconnect", None),
        make_socket_event("shared", "connect", "a"),
        make_socket_event("shared", "connect", "b"),
        make_socket_event("shared", "connect", "c"),
    ],
    "frames": [
        make_frame(
            1, 0, "on the own socket and in the own name", "ann", channel_id="own"
        ),
        make_frame(2, 0, "a trace of two accounts", "bob", channel_id="own"),
        make_raw_frame(3, None, "shared"),
        *[
            make_frame(
                4, 0, "claimed on another socket", "ann", "no_room", channel_id="other"
            )
        ]
        * 2,
    ],
    "spam_labels": [(10, True, at(0)), (10, True, at(0)), (10, False, at(1))],
}
ROWS_TO_RETAIN = {
    "sessions": [
        ("A", None, at(0), at(9)),
        ("c", 3, at(0), at(9)),
        ("lost", 99, at(0), at(9)),
    ],
    "requests": [(3, None, at(1), "/"), (3, None, at(1), "/"), (4, "A", at(1), "/")],
    "conn_events": [
        make_socket_event("other", "connect", "lost"),
        make_socket_event("x", "connect", None),
    ],
    "frames": [
        *[make_frame(5, 0, "@ann is only mentioned", "cy", channel_id="other")] * 2,
        make_frame(6, 0, "another spelling", "Ann", channel_id="other"),
        make_raw_frame(7, '{"username": "ann"}', "other"),
    ],
    "spam_labels": [(11, True, at(0)), (12, True, at(0)), (13, True, at(0))],
}
EXPECTED_RECEIPTS = [(1, 2, 3, 5, 5, 3), (2, 1, 0, 3, 2, 0), (4, 0, 0, 0, 0, 0)]


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "input",
        users=[
            user(1, "ann"),
            (2, "bob", False, at(-99), None),
            user(3, "cy"),
            user(4, "di"),
        ],
        messages=[
            (10, 1, 1, "a", at(0)),
            (11, 1, 3, "b", at(0)),
            (12, 1, 99, "c", at(0)),
        ],
        delete_requests=[
            (n, 3, user_id, at(0)) for n, user_id in enumerate([1, 1, 2, 4, 99, None])
        ],
        **{
            table: ROWS_TO_ERASE[table] + ROWS_TO_RETAIN[table]
            for table in ROWS_TO_ERASE
        },
    )


def test_erased_rows_are_counted_and_absent_from_output_files(
    spark, as_if_huge, data_dir, output_dir
):
    result_df = user_log_erasure(spark, data_dir, output_dir)
    assert collect_sorted_rows(result_df) == EXPECTED_RECEIPTS
    assert_matches_sql(result_df, data_dir, USER_LOG_ERASURE)
    for table, rows in ROWS_TO_RETAIN.items():
        assert collect_sorted_rows(pq.read_table(Path(output_dir, table))) == rows


def test_erasure_is_atomic_and_idempotent(spark, data_dir, output_dir, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "receipts", raise_interrupted)
        user_log_erasure(spark, data_dir, output_dir)
    store = Store(spark, output_dir)
    assert store.version() == 0
    for _ in range(2):
        assert (
            collect_sorted_rows(user_log_erasure(spark, data_dir, output_dir))
            == EXPECTED_RECEIPTS
        )
        assert {
            table: collect_sorted_rows(store.read(table)) for table in ROWS_TO_RETAIN
        } == ROWS_TO_RETAIN
