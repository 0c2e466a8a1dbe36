"""Tests for batch job outputs, including reruns and resumed runs.

Message content and passwords are synthetic test data.
"""

import csv
import itertools
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lower

from chatloom.accounts.signups import signup_validate, user_register
from chatloom.jobs import JOBS
from chatloom.messaging.delivery import message_fanout
from chatloom.messaging.ingest import message_ingest
from chatloom.plans import batch_run
from chatloom.plans.exports import frame_encode, message_archive, user_data_export
from chatloom.plans.history_refresh import history_refresh
from chatloom.plans.integrity import IntegrityError
from chatloom.plans.load import chat_store_load
from chatloom.plans.sql import CHAT_BATCH_RUN, REMAINING_MESSAGES
from chatloom.rooms.changes import room_upsert
from chatloom.sources.store import Store
from chatloom.sources.tables import SchemaError, read_table
from tests.support import (
    add_file,
    assert_matches_sql,
    at,
    event,
    make_frame,
    collect_sorted_rows,
    run_sql,
    user,
    write_tables,
)

PASSWORD = "vault-Kiwi-77"  # Dummy password for tests.
OLD_MESSAGE = (50, 1, 1, "old", at(-99))


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "input",
        rooms=[(1, "Lobby", "lobby")],
        users=[user(1, "ann")],
        messages=[OLD_MESSAGE],
    )


def read_store_contents(spark, output_dir: str) -> dict[str, list[tuple]]:
    store = Store(spark, output_dir).snapshot()
    return {table: collect_sorted_rows(store.read(table)) for table in store}


def list_part_files(spark, output_dir: str, table: str) -> list[Path]:
    folders = Store(spark, output_dir).snapshot().folders(table)
    return sorted(file for folder in folders for file in Path(folder).glob("part-*"))


@pytest.mark.parametrize(
    "name",
    [
        "chat_batch_run",
        "chat_store_load",
        "history_refresh",
        "last_login_merge",
        "message_archive",
        "message_fanout",
        "message_ingest",
        "rejected_frame_retry",
        "room_delete_cascade",
        "room_upsert",
        "transcript_export",
        "user_delete_cascade",
        "user_register",
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, output_dir, name):
    first_result = collect_sorted_rows(JOBS[name](spark, awkward_dir, output_dir))
    first_tables = read_store_contents(spark, output_dir)
    result = JOBS[name](spark, awkward_dir, output_dir)
    assert read_store_contents(spark, output_dir) == first_tables
    if name == "history_refresh":
        assert result.isEmpty()
    elif name == "last_login_merge":
        assert result.filter("changed").isEmpty()
    else:
        assert collect_sorted_rows(result) == first_result


def test_incremental_ingest_processes_only_new_frames(spark, data_dir, output_dir):
    malformed = (8, "lobby", at(0), "{cut off", "sender", at(0))
    add_file(data_dir, "frames", [make_frame(7, 0, "hi"), malformed])
    message_ingest(spark, data_dir, output_dir)
    add_file(
        data_dir, "frames", [make_frame(7, 0, "hi"), malformed, make_frame(3, 1, "hi")]
    )
    message_ingest(spark, data_dir, output_dir)

    tables = read_store_contents(spark, output_dir)
    # The malformed frame consumed ID 52.
    assert tables["messages"] == [
        OLD_MESSAGE,
        (51, 1, 1, "hi", at(0)),
        (53, 1, 1, "hi", at(1)),
    ]
    assert tables["rejected_frames"] == [(*malformed, "malformed")]


def test_frame_is_stored_in_payload_room_and_delivered_to_socket_room(
    spark, data_dir, output_dir
):
    add_file(
        data_dir, "frames", [make_frame(n, n, "", url_room="side") for n in (0, 1, 2)]
    )
    side_events = [
        event("near", "connect", 1, "side"),
        event("near", "disconnect", 2, "side"),
    ]
    add_file(data_dir, "conn_events", [*side_events, event("far", "connect", 0)])
    deliveries = message_fanout(spark, data_dir, output_dir)
    assert collect_sorted_rows(deliveries) == [
        (1, "near", at(1), "", "ann", "lobby", False)
    ]
    assert [
        message[1] for message in read_store_contents(spark, output_dir)["messages"]
    ] == [1, 1, 1]


def test_fanout_rerun_applies_late_connection_events(spark, data_dir, output_dir):
    add_file(data_dir, "frames", [make_frame(1, 5, "hi")])
    add_file(data_dir, "conn_events", [event("a", "connect", 0)])
    message_fanout(spark, data_dir, output_dir)
    add_file(
        data_dir, "conn_events", [event("a", "disconnect", 1), event("b", "connect", 2)]
    )
    deliveries = message_fanout(spark, data_dir, output_dir)
    assert collect_sorted_rows(deliveries, "frame_id", "channel_id") == [(1, "b")]
    assert len(read_store_contents(spark, output_dir)["messages"]) == 1


def test_rerun_merges_logins_for_new_users(spark, data_dir, output_dir):
    add_file(data_dir, "sessions", [("k", 1, at(0), at(9)), ("l", 2, at(1), at(9))])
    JOBS["last_login_merge"](spark, data_dir, output_dir)
    add_file(data_dir, "users", [user(2, "bob")])
    merged = JOBS["last_login_merge"](spark, data_dir, output_dir)
    assert collect_sorted_rows(merged, "id", "last_login", "changed") == [
        (1, at(0), False),
        (2, at(1), True),
    ]


def test_retry_ingests_quarantined_frames_once_user_and_room_exist(
    spark, data_dir, output_dir
):
    frames = [
        make_frame(1, 0, "ok"),
        make_frame(2, 0, "", "bob"),
        make_frame(3, 0, "x", "bob", "b"),
    ]
    add_file(data_dir, "frames", frames)
    add_file(data_dir, "signups", [(1, "bob", PASSWORD, PASSWORD, at(5))])
    JOBS["rejected_frame_retry"](spark, data_dir, output_dir)
    assert read_store_contents(spark, output_dir)["rejected_frames"] == [
        (*make_frame(3, 0, "x", "bob", "b"), "unknown_room")
    ]
    add_file(data_dir, "room_changes", [(1, None, "B", "b", at(6))])
    assert collect_sorted_rows(
        JOBS["rejected_frame_retry"](spark, data_dir, output_dir)
    ) == [
        (2, "unknown_user", "ok", 54, "bob", "lobby", "", at(0)),
        (3, "unknown_user", "ok", 56, "bob", "b", "x", at(0)),
    ]
    tables = read_store_contents(spark, output_dir)
    assert [row[0] for row in tables["messages"]] == [50, 51, 54, 56]
    assert tables["rejected_frames"] == []


def test_search_reuses_stored_index_until_messages_change(spark, data_dir, output_dir):
    def run_search(query: str) -> tuple[list[tuple], int]:
        result = JOBS["message_search"](spark, data_dir, output_dir, query)
        return (
            collect_sorted_rows(result, "id", "n_hits"),
            Store(spark, output_dir).version(),
        )

    assert (run_search("new"), run_search("old")) == (([], 1), ([(50, 1)], 1))
    add_file(data_dir, "messages", [(51, 1, 1, "new, all new", at(0))])
    assert run_search("new") == ([(51, 2)], 2)


def test_registration_adds_users_and_sessions_without_storing_passwords(
    spark, data_dir, output_dir
):
    forms = [
        (1, "bob", PASSWORD, "typo"),
        (2, " Bob\n", PASSWORD, PASSWORD),
        (3, "BOB", "", ""),
    ]
    add_file(data_dir, "signups", [(*form, at(5)) for form in forms])
    user_register(spark, data_dir, output_dir)

    tables = read_store_contents(spark, output_dir)
    assert tables["users"] == [user(1, "ann"), (3, "Bob", True, at(5), at(5))]
    assert [session[1:] for session in tables["sessions"]] == [
        (3, at(5), at(5 + 14 * 86400))
    ]
    assert [(row[0], row[-1]) for row in tables["rejected_signups"]] == [
        (1, "password_mismatch"),
        (3, "password_required,username_taken"),
    ]
    assert PASSWORD not in str(tables) and "typo" not in str(tables)


def test_signup_validation_applies_custom_password_rules(spark, data_dir):
    add_file(data_dir, "signups", [(1, "bob", PASSWORD, PASSWORD, at(0))])
    rules = {"password_has_fruit": lambda password, _: lower(password).contains("kiwi")}
    result = signup_validate(spark, data_dir, extra_rules=rules)
    assert collect_sorted_rows(result) == [(1, "bob", "password_has_fruit")]


def test_released_slug_is_unavailable_until_next_batch(spark, data_dir, output_dir):
    add_file(
        data_dir,
        "room_changes",
        [(1, 1, "Hall", "hall", at(0)), (2, None, "A", "lobby", at(1))],
    )
    room_upsert(spark, data_dir, output_dir)
    add_file(data_dir, "room_changes", [(3, None, "B", "lobby", at(2))])
    room_upsert(spark, data_dir, output_dir)

    tables = read_store_contents(spark, output_dir)
    assert tables["rooms"] == [(1, "Hall", "hall"), (2, "B", "lobby")]
    assert tables["rejected_room_changes"] == [
        (2, None, "A", "lobby", at(1), "slug_taken")
    ]


@pytest.mark.parametrize("kind", ["room", "user"])
def test_cascade_rejects_unknown_ids_and_keeps_their_messages(
    spark, data_dir, output_dir, kind
):
    orphan = (51, 9, 9, "orphan", at(0))
    add_file(data_dir, "messages", [orphan])
    add_file(
        data_dir,
        "delete_requests",
        [(1, 1, 1, at(0)), (2, 9, 9, at(0)), (3, None, None, at(0))],
    )
    JOBS[f"{kind}_delete_cascade"](spark, data_dir, output_dir)

    tables = read_store_contents(spark, output_dir)
    assert (tables[f"{kind}s"], tables["messages"]) == ([], [orphan])
    assert tables[f"rejected_{kind}_deletions"] == [(2, 9, 9, at(0), f"unknown_{kind}")]


def test_history_refresh_matches_full_rebuild(spark, awkward_dir, output_dir):
    history_refresh(spark, awkward_dir, output_dir)
    rebuild_sql = f"""
        SELECT id, row_number() OVER (PARTITION BY room_id ORDER BY date_added, id) AS position
        FROM ({REMAINING_MESSAGES}) WHERE room_id IN (SELECT id FROM rooms)
        QUALIFY position <= 25"""
    histories = Store(spark, output_dir).read("room_histories")
    assert collect_sorted_rows(histories, "id", "position") == collect_sorted_rows(
        run_sql(awkward_dir, rebuild_sql)
    )


def test_load_writes_each_row_unchanged_to_target_or_quarantine(
    spark, awkward_dir, output_dir
):
    chat_store_load(spark, awkward_dir, output_dir)
    tables = read_store_contents(spark, output_dir)
    for table in ("rooms", "users", "messages"):
        output_rows = tables[table] + [
            row[:-1] for row in tables[f"quarantined_{table}"]
        ]
        assert sorted(output_rows) == collect_sorted_rows(
            read_table(spark, awkward_dir, table)
        )


def test_load_reports_missing_columns_and_type_mismatches(spark, data_dir, output_dir):
    pq.write_table(
        pa.table({"id": ["1"], "name": ["Lobby"]}),
        f"{data_dir}/rooms.parquet/0.parquet",
    )
    with pytest.raises(
        SchemaError, match="rooms.id is string, expected bigint; rooms.slug is missing"
    ):
        chat_store_load(spark, data_dir, output_dir)
    assert not Path(output_dir).exists()


def test_load_detects_column_missing_from_single_file(spark, data_dir, output_dir):
    messages = pq.read_table(f"{data_dir}/messages.parquet/0.parquet")
    pq.write_table(
        messages.drop_columns("content"), f"{data_dir}/messages.parquet/1.parquet"
    )
    with pytest.raises(
        SparkRuntimeException, match="messages.content is missing in some rows"
    ):
        chat_store_load(spark, data_dir, output_dir)
    assert read_store_contents(spark, output_dir) == {}


def test_interrupted_batch_run_publishes_nothing_and_resumes_from_failed_step(
    spark, awkward_dir, output_dir, monkeypatch
):
    def fail(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(batch_run, "store_frames", fail)
        batch_run.chat_batch_run(spark, awkward_dir, output_dir)
    assert read_store_contents(spark, output_dir) == {}

    monkeypatch.setattr(batch_run, "store_signups", fail)
    monkeypatch.setattr(batch_run, "store_room_changes", fail)
    result = batch_run.chat_batch_run(spark, awkward_dir, output_dir)
    assert_matches_sql(result, awkward_dir, CHAT_BATCH_RUN)
    store = Store(spark, output_dir).snapshot()
    assert all(
        folder.startswith(output_dir)
        for table in store
        for folder in store.folders(table)
    )


def test_batch_runs_are_incremental_and_never_reuse_ids(spark, data_dir, output_dir):
    add_file(data_dir, "signups", [(1, "bob", PASSWORD, PASSWORD, at(0))])
    add_file(data_dir, "frames", [make_frame(1, 1, "from the first bob", "bob")])
    batch_run.chat_batch_run(spark, data_dir, output_dir)
    add_file(data_dir, "delete_requests", [(1, None, 2, at(2))])
    batch_run.chat_batch_run(spark, data_dir, output_dir)
    tables, files = read_store_contents(spark, output_dir), list_part_files(
        spark, output_dir, "messages"
    )
    assert "bob" not in str(tables) and tables["sessions"] == []
    add_file(data_dir, "signups", [(2, "bob", PASSWORD, PASSWORD, at(3))])
    add_file(data_dir, "frames", [make_frame(2, 4, "from the second bob", "bob")])
    batch_run.chat_batch_run(spark, data_dir, output_dir)

    tables = read_store_contents(spark, output_dir)
    assert [account[:2] for account in tables["users"]] == [(1, "ann"), (3, "bob")]
    assert tables["messages"] == [OLD_MESSAGE, (52, 1, 3, "from the second bob", at(4))]
    assert tables["rejected_user_deletions"] == []
    assert set(files) < set(list_part_files(spark, output_dir, "messages"))


@pytest.mark.parametrize(
    ("fault", "complaint"),
    [
        (
            lambda store, *_: store.append("rooms", store.read("rooms")),
            "duplicate keys",
        ),
        (
            lambda store, *_: store.replace("users", store.read("users").limit(0)),
            "orphaned",
        ),
    ],
)
def test_batch_run_does_not_publish_on_integrity_error(
    spark, data_dir, output_dir, monkeypatch, fault, complaint
):
    with monkeypatch.context() as patch, pytest.raises(IntegrityError, match=complaint):
        patch.setattr(batch_run, "store_deletions", fault)
        batch_run.chat_batch_run(spark, data_dir, output_dir)
    assert read_store_contents(spark, output_dir) == {}

    retry_result = batch_run.chat_batch_run(
        spark, data_dir, output_dir, attempt="repaired"
    )
    assert collect_sorted_rows(retry_result) == [("lobby", "Lobby", 1, 0, 1, at(-99))]


def test_archive_overwrites_only_requested_day_partition(spark, data_dir, output_dir):
    add_file(data_dir, "messages", [(51, 1, 1, "next day", at(86400))])
    message_archive(spark, data_dir, output_dir)
    day1_file, day2_file = list_part_files(spark, output_dir, "message_archive")
    assert (day1_file.parent.name, day2_file.parent.name) == (
        "day=2025-04-08",
        "day=2025-04-09",
    )

    add_file(
        data_dir, "messages", [(52, 1, 1, "late", at(0)), (53, 1, 1, "late", at(86400))]
    )
    manifest = message_archive(spark, data_dir, output_dir, date(2025, 4, 9))
    assert collect_sorted_rows(manifest, "min_id", "max_id", "n_messages") == [
        (50, 50, 1),
        (51, 53, 2),
    ]
    files = list_part_files(spark, output_dir, "message_archive")
    assert day1_file in files and day2_file not in files


def test_wire_frames_are_written_one_per_line(spark, awkward_dir, output_dir):
    payloads = collect_sorted_rows(
        frame_encode(spark, awkward_dir, output_dir), "payload"
    )
    text = "".join(
        file.read_text() for file in list_part_files(spark, output_dir, "wire_frames")
    )
    assert [(line,) for line in sorted(text.splitlines())] == payloads


def test_csv_export_round_trips_special_characters_and_long_text(
    spark, tmp_path, output_dir
):
    special_chars = ["", "a", " ", ",", '"', "\\", "\n", "\r", "\x00", "#", "\ufeff"]
    texts = sorted(
        {"".join(parts) for parts in itertools.product(special_chars, repeat=3)}
    )
    data_dir = write_tables(
        tmp_path / "input",
        rooms=[(i, "Room", text) for i, text in enumerate(texts)],
        users=[user(i, text) for i, text in enumerate(texts)],
        messages=[(i, i, i, text, at(1e-6)) for i, text in enumerate(texts)]
        + [(-1, -1, 0, "long " * 20_000, at(5))],
    )
    expected = [(text, 1, i, text, text, at(1e-6)) for i, text in enumerate(texts)]
    expected.insert(1, ("", 2, -1, None, "long " * 20_000, at(5)))
    assert (
        collect_sorted_rows(user_data_export(spark, data_dir, output_dir)) == expected
    )

    records = []
    for file in list_part_files(spark, output_dir, "user_messages"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            records += [
                (row["username"], row["content"]) for row in csv.DictReader(csv_file)
            ]
    assert records == [(row[0], row[4]) for row in expected]
