"""Compare parallel replays with a sequential reference implementation. Passwords are synthetic."""

import random
from collections import Counter

import pytest

from chatloom.accounts.signups import validate_form_fields
from chatloom.messaging.frames import decode_frames
from chatloom.plans.event_replay import chat_event_replay
from chatloom.rooms.changes import check_room_forms
from chatloom.rooms import slug_claims
from chatloom.rooms.replay import room_changes_replay
from chatloom.session import SLICE_ROWS, TASK_ROWS, settings
from chatloom.sources.store import Store
from chatloom.sources.tables import read_tables
from tests.support import at, make_frame, collect_sorted_rows, user, write_tables


class InMemoryService:
    """Reference model of the service that applies events sequentially to in-memory tables."""

    def __init__(self, spark, data_dir: str, until=at(10**9), deletions: bool = True):
        rooms, users, messages = read_tables(
            spark, data_dir, "rooms", "users", "messages"
        )
        self.rooms = {
            room_id: (slug, name) for room_id, name, slug in collect_sorted_rows(rooms)
        }
        self.users = dict(collect_sorted_rows(users, "id", "username"))
        self.messages = collect_sorted_rows(
            messages, "room_id", "user_id", "content", "date_added"
        )
        self.outcomes = []

        tables = (
            "delete_requests",
            "signups",
            "common_passwords",
            "room_changes",
            "frames",
        )
        delete_requests, signups, passwords, changes, frames = read_tables(
            spark, data_dir, *tables
        )
        if not deletions:
            delete_requests = delete_requests.limit(0)
        event_sources = [
            (self.delete, delete_requests, "requested_at delete_id room_id user_id"),
            (
                self.sign_up,
                validate_form_fields(signups, passwords),
                "submitted_at signup_id username form_errors",
            ),
            (
                self.change,
                check_room_forms(changes, rooms),
                "changed_at change_id id name slug error",
            ),
            (
                self.send,
                decode_frames(frames),
                "received_at frame_id message username room",
            ),
        ]
        events = [
            (row[0], precedence, row[1], handler, row)
            for precedence, (handler, df, columns) in enumerate(event_sources)
            for row in collect_sorted_rows(df, *columns.split())
        ]
        for event_time, _, _, handler, row in sorted(
            events, key=lambda event: event[:3]
        ):
            if event_time <= until:
                handler(*row)

    def delete(self, _event_time, _delete_id, room_id, user_id):
        if self.rooms.pop(room_id, None) is not None:
            self.messages = [
                message for message in self.messages if message[0] != room_id
            ]
        if self.users.pop(user_id, None) is not None:
            self.messages = [
                message for message in self.messages if message[1] != user_id
            ]

    def sign_up(self, _event_time, signup_id, username, form_errors):
        if not form_errors and username.lower() not in map(
            str.lower, self.users.values()
        ):
            self.users[f"new {signup_id}"] = username

    def change(self, _event_time, change_id, room_id, name, slug, error):
        if room_id is not None and room_id not in self.rooms:
            error = "unknown_id"
        if not error and self.room_with(slug) not in (None, room_id):
            error = "slug_taken"
        if error:
            self.outcomes.append((change_id, error, None))
        elif room_id is None:
            self.outcomes.append((change_id, "created", None))
            self.rooms[f"new {change_id}"] = slug, name
        else:
            self.outcomes.append((change_id, "edited", self.rooms[room_id][0]))
            self.rooms[room_id] = slug, name

    def send(self, event_time, _frame_id, message, username, slug):
        user_id = next(
            (key for key, name in self.users.items() if name == username), None
        )
        if user_id is not None and self.room_with(slug) is not None:
            self.messages.append((self.room_with(slug), user_id, message, event_time))

    def room_with(self, slug):
        return next((key for key, room in self.rooms.items() if room[0] == slug), None)


def assert_room_replay_matches_sequential(
    spark, data_dir: str, output_dir: str
) -> None:
    service = InMemoryService(spark, data_dir, deletions=False)
    assert collect_sorted_rows(
        room_changes_replay(spark, data_dir, output_dir)
    ) == sorted(service.outcomes)
    rooms = Store(spark, output_dir).read("rooms")
    assert collect_sorted_rows(rooms, "slug", "name") == sorted(service.rooms.values())
    assert len(set(collect_sorted_rows(rooms, "id"))) == len(service.rooms)


def assert_event_replay_matches_sequential(
    spark, data_dir: str, output_dir: str, **until
) -> None:
    def count_by_natural_key(rooms: dict, users: dict, messages: list) -> Counter:
        return Counter(
            (rooms.get(room_id, room_id), users.get(user_id, user_id), *rest)
            for room_id, user_id, *rest in messages
        )

    service = InMemoryService(spark, data_dir, **until)
    report = chat_event_replay(spark, data_dir, output_dir, **until)
    store = Store(spark, output_dir)
    rooms = {
        room_id: (slug, name)
        for room_id, name, slug in collect_sorted_rows(store.read("rooms"))
    }
    users = dict(collect_sorted_rows(store.read("users"), "id", "username"))
    messages = collect_sorted_rows(
        store.read("messages"), "room_id", "user_id", "content", "date_added"
    )

    assert (
        collect_sorted_rows(report, "slug", "name")
        == sorted(rooms.values())
        == sorted(service.rooms.values())
    )
    assert sorted(users.values()) == sorted(service.users.values())
    assert count_by_natural_key(rooms, users, messages) == count_by_natural_key(
        service.rooms, service.users, service.messages
    )
    assert len(set(collect_sorted_rows(store.read("messages"), "id"))) == len(messages)


def test_room_replay_matches_sequential_on_typical_data(spark, small_dir, output_dir):
    assert_room_replay_matches_sequential(spark, small_dir, output_dir)


@pytest.mark.parametrize("task_rows", ["40", "100000"])
def test_room_replay_handles_frequent_slug_conflicts(
    spark, tmp_path, output_dir, task_rows
):
    rng = random.Random(task_rows)
    changes = [
        (
            change_id,
            rng.choice([*range(12)] * 5 + [None]),
            "N",
            f"s{rng.randrange(20)}",
            at(rng.randrange(50)),
        )
        for change_id in range(200)
    ]
    rooms = [(room_id, "N", f"s{room_id}") for room_id in range(12)]
    data_dir = write_tables(tmp_path / "input", rooms=rooms, room_changes=changes)
    with settings(spark, {TASK_ROWS: task_rows, SLICE_ROWS: "10"}):
        assert_room_replay_matches_sequential(spark, data_dir, output_dir)


def test_room_replay_resolves_chain_of_dependent_slug_changes(spark, tmp_path):
    rooms = [(room_id, "N", f"s{room_id}") for room_id in range(1, 3001)]
    changes = [(i, i, "N", f"s{i - 1}", at(i)) for i in range(1, 3001)]
    data_dir = write_tables(tmp_path, rooms=rooms, room_changes=changes)
    assert set(collect_sorted_rows(room_changes_replay(spark, data_dir), "status")) == {
        ("edited",)
    }


def test_room_replay_handles_hot_keys_exceeding_task_row_limit(
    spark, tmp_path, output_dir
):
    hot_slug_rows = [(i, None, "N", "wanted", at(i)) for i in range(1500)]
    hot_room_rows = [(-i, 1, "N", f"own{i % 700}", at(i)) for i in range(1, 1500)]
    data_dir = write_tables(
        tmp_path / "input",
        rooms=[(1, "N", "s")],
        room_changes=hot_slug_rows + hot_room_rows,
    )
    with settings(spark, {TASK_ROWS: "5"}):
        assert_room_replay_matches_sequential(spark, data_dir, output_dir)


def test_event_replay_matches_sequential_on_typical_data(spark, small_dir, output_dir):
    assert_event_replay_matches_sequential(spark, small_dir, output_dir)


def test_point_in_time_replay_matches_sequential_on_edge_cases(
    spark, awkward_dir, output_dir
):
    with settings(spark, {SLICE_ROWS: "10"}):
        assert_event_replay_matches_sequential(
            spark, awkward_dir, output_dir, until=at(1080)
        )


def test_usernames_and_slugs_are_reusable_at_deletion_timestamp(
    spark, tmp_path, output_dir
):
    password = "vault-Kiwi-77"  # Dummy password for this test.
    data_dir = write_tables(
        tmp_path / "input",
        rooms=[(1, "Old", "lobby")],
        users=[user(1, "ann")],
        delete_requests=[(1, 1, 1, at(10))],
        signups=[
            (1, "ann", password, password, at(9)),
            (2, "ann", password, password, at(10)),
        ],
        room_changes=[
            (1, None, "Early", "lobby", at(9)),
            (2, 1, "Gone", "x", at(10)),
            (3, None, "New", "lobby", at(10)),
        ],
        frames=[make_frame(1, 9, "goes with the old room"), make_frame(2, 10, "stays")],
    )
    assert collect_sorted_rows(chat_event_replay(spark, data_dir, output_dir)) == [
        ("lobby", "New", 1, 1, 1, at(10))
    ]
    outcomes = Store(spark, output_dir).read("replayed_room_changes")
    assert collect_sorted_rows(outcomes, "change_id", "status") == [
        (1, "slug_taken"),
        (2, "unknown_id"),
        (3, "created"),
    ]


def test_uncontested_and_blocked_claims_skip_python_replay(spark, monkeypatch):
    monkeypatch.delattr(slug_claims, "_play_through")
    existing = [(0, 0, "lobby", True)]
    pending = [
        (turn, turn, "lobby" if turn % 2 else f"new{turn}", None)
        for turn in range(1, 400)
    ]
    schema = "turn bigint, room_id bigint, slug string, granted boolean"
    resolved = slug_claims.resolve_claims(
        spark.createDataFrame(existing + pending, schema)
    )
    assert collect_sorted_rows(resolved, "turn", "granted") == [
        (turn, turn % 2 == 0) for turn in range(400)
    ]
