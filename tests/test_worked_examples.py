"""Check jobs against hand-computed results for edge-case inputs. All text is synthetic."""

from datetime import date

import pytest

from chatloom.jobs import JOBS
from tests.support import at, make_frame, collect_sorted_rows, user, write_tables

SECONDS_PER_DAY = 86400
TUESDAY = date(2025, 4, 8)
WEDNESDAY = date(2025, 4, 9)
ROOMS = [(1, "Lobby", "lobby"), (2, "<Dev>", "dev")]
USERS = [user(1, "ann"), user(2, "bob"), (3, "Bo", False, at(0), None)]


def socket(
    channel_id: str, url_room: str, session_key: str, **seconds_by_action: list[int]
) -> list[tuple]:
    return [
        (channel_id, url_room, action, at(second), session_key, at(second))
        for action, seconds in seconds_by_action.items()
        for second in seconds
    ]


SERVICE_TABLES = {
    # One more message than the page size, all with the same timestamp.
    "messages": [
        (message_id, 1, 1, f"m{message_id}", at(-10)) for message_id in range(26, 0, -1)
    ],
    "sessions": [
        (session_key, user_id, at(0), at(100))
        for session_key, user_id in zip("abcn", (1, 2, 3, None))
    ],
    "conn_events": [
        *socket("A", "lobby", "a", connect=[0, 5], disconnect=[-1, 10, 11]),
        *socket("A2", "dev", "a", connect=[0], disconnect=[0]),
        *socket("B", "dev", "b", connect=[1], disconnect=[4]),
        *socket("B2", "dev", "b", connect=[304]),
        *socket("lone", "Dev", "b", disconnect=[0]),
    ],
    "frames": [
        *[make_frame(1, 0, "hé", channel_id="A")] * 2,
        make_frame(2, 10, "<SCRIPT", channel_id="A"),
        make_frame(3, 2, "", url_room="dev", channel_id="B"),
        make_frame(4, 4, "<3", "Bo", "dev"),
        make_frame(5, 304, "yo", "bob", "dev", channel_id="B2"),
        make_frame(6, 0, "", "Ann", "Dev"),
        make_frame(7, 0, "", "ann", "Dev"),
        (8, "dev", at(0), None, "B", at(600)),
        (9, "dev", at(0), "{}", "B", at(601)),
    ],
    "requests": [
        *[(1, "a", at(0), "/rooms/lobby/")] * 2,
        (2, "a", at(100), "/rooms/"),
        (3, "b", at(99), "/rooms/"),
        (4, "b", at(1), "/rooms/Dev/"),
        (5, "b", at(1), "/rooms/dev/"),
        *[
            (request_id, session_key, at(1), "/")
            for request_id, session_key in enumerate([None, "A", "n", "c"], 6)
        ],
        (10, "a", at(0), "/rooms/"),
    ],
    "room_changes": [
        (1, 9, "Gone", "gone", at(0)),
        (2, None, " ", "a", at(0)),
        (3, None, "A", "a" * 51, at(0)),
        (4, 1, "Hall", " hall\n", at(9)),
        (5, None, "A", "lobby", at(0)),
        (6, None, "A", "hall", at(0)),
    ],
}
PAGE_MESSAGE_IDS = range(1, 26)
SERVICE_EXPECTED = {
    "frame_resolve frame_id status user_id room_id": [
        *[(frame_id, "ok", 1, 1) for frame_id in (1, 2, 3)],
        (4, "ok", 3, 2),
        (5, "ok", 2, 2),
        (6, "unknown_user", None, None),
        (7, "unknown_room", 1, None),
        (8, "malformed", None, None),
        (9, "bad_field", None, None),
    ],
    "user_lookup username id n_frames": [
        ("Ann", None, 1),
        ("Bo", 3, 1),
        ("ann", 1, 4),
        ("bob", 2, 1),
    ],
    "ingest_health_daily status n_frames n_repeats n_late": [
        ("bad_field", 1, 0, 1),
        ("malformed", 1, 0, 0),
        ("ok", 5, 1, 0),
        ("unknown_room", 1, 0, 0),
        ("unknown_user", 1, 0, 0),
    ],
    "membership_intervals channel_id joined_at left_at": [
        ("A", at(0), at(10)),
        ("A2", at(0), at(0)),
        ("B", at(1), at(4)),
        ("B2", at(304), None),
    ],
    "room_peak_concurrency": [("dev", 3, 1, at(1), 1), ("lobby", 1, 1, at(0), 0)],
    "visible_deliveries frame_id channel_id": [(1, "A"), (5, "B2")],
    "connection_delivery_totals": [
        ("A", "lobby", 1, 1, 3, at(0)),
        ("A2", "dev", 0, 0, 0, None),
        ("B", "dev", 1, 0, 0, at(2)),
        ("B2", "dev", 1, 1, 2, at(304)),
    ],
    "room_feed channel_id position origin content": [
        *[
            ("A", message_id, "history", f"m{message_id}")
            for message_id in PAGE_MESSAGE_IDS
        ],
        ("A", 26, "live", "hé"),
        ("B2", 1, "history", "<3"),
        ("B2", 2, "live", "yo"),
    ],
    "history_gap channel_id n_before n_hidden": [
        ("A", 26, 1),
        ("A2", 0, 0),
        ("B", 0, 0),
        ("B2", 1, 0),
    ],
    "misrouted_frames": [(3, "dev", "lobby", 1, 1)],
    "markup_exposure": [(2, "lobby", 1, True, 0)],
    "impersonation_audit": [
        (3, "other_user", 1, 2),
        (4, "no_connection", 3, None),
        (5, "anonymous", 2, None),
    ],
    "unauthenticated_listeners": [("dev", 3, 1, 3, 1)],
    "reconnect_losses": [("b", "dev", at(4), at(304), 1)],
    "user_online_time": [(1, TUESDAY, 10_000_000, 1), (2, TUESDAY, 3_000_000, 1)],
    "unread_counts": [(1, 1, at(10), 0), (1, 2, at(0), 2), (2, 2, at(4), 1)],
    "request_gate request_id reason user_id": [
        (1, "ok", 1),
        (2, "not_live", None),
        (3, "ok", 2),
        (4, "ok", 2),
        (5, "ok", 2),
        (6, "no_key", None),
        (7, "unknown_session", None),
        (8, "no_user", None),
        (9, "inactive", None),
        (10, "ok", 1),
    ],
    "room_page_serve": [
        (1, "room", "ann", "Lobby", ",".join(map(str, PAGE_MESSAGE_IDS))),
        (2, "login", None, None, None),
        (3, "directory", "bob", None, None),
        (4, "unknown_room", "bob", None, None),
        (5, "room", "bob", "<Dev>", ""),
        (10, "directory", "ann", None, None),
    ],
    "visit_funnel": [(TUESDAY, 2, 1, 1, 1)],
    "room_history_all slug position id": [
        ("lobby", message_id, message_id) for message_id in PAGE_MESSAGE_IDS
    ],
    "room_messages position id": [
        (message_id, message_id) for message_id in range(1, 27)
    ],
    "room_scrollback page n_messages newest_id oldest_id": [
        (1, 25, 26, 2),
        (2, 1, 1, 1),
    ],
    "room_directory": [
        ("<Dev>", "dev", "/rooms/dev/"),
        ("Lobby", "lobby", "/rooms/lobby/"),
    ],
    "room_lookup slug id found": [
        ("Dev", None, False),
        ("dev", 2, True),
        ("lobby", 1, True),
    ],
    "room_change_validate change_id status": [
        *enumerate(
            ["unknown_id", "bad_name", "bad_slug", "ok", "slug_taken", "conflict"], 1
        )
    ],
    "lookalike_usernames": [(2, 3, "bob", "Bo", 1)],
    "duplicate_keys": [
        ("frames", "frame_id", "1", 2),
        ("requests", "request_id", "1", 2),
    ],
    "stream_room_rates url_room window_start n_frames n_channels": [
        ("Dev", at(0), 2, 1),
        ("dev", at(0), 3, 2),
        ("dev", at(300), 1, 1),
        ("lobby", at(0), 2, 1),
    ],
    "stream_page_to_socket": [
        (1, "lobby", "A", 0),
        (4, "Dev", None, None),
        (5, "dev", "B", 0),
    ],
    "stream_history_view slug position message_id frame_id": [
        ("dev", 1, None, 4),
        ("dev", 2, None, 5),
        *[("lobby", message_id, message_id, None) for message_id in PAGE_MESSAGE_IDS],
    ],
}

DUPLICATE_CONTENT = "x" * 60
CONVERSATION_TABLES = {
    "messages": [
        (1, 1, 1, "@bob <'&lt;'>", at(0)),
        (2, 1, 2, "@ann @Bo, hi", at(1800)),
        (3, 1, 2, "@ann @Bo, hi", at(1805)),
        (4, 1, 9, "@bob", at(3606)),
        (5, 7, 9, DUPLICATE_CONTENT, at(SECONDS_PER_DAY)),
        (6, 7, 1, DUPLICATE_CONTENT, at(SECONDS_PER_DAY)),
    ],
    "delete_requests": [(1, 7, 1, at(0))],
}
CONVERSATION_EXPECTED = {
    "conversation_bursts room_id first_id n_messages n_authors": [
        (1, 1, 3, 2),
        (1, 4, 1, 1),
        (7, 5, 2, 2),
    ],
    "reply_latency": [
        (1, 2, 1_800_000_000, 1_801_000_000, 1_801_000_000),
        (7, 1, 0, 0, 0),
    ],
    "double_sends": [(3, 1, 2, 2, 5_000_000)],
    "reply_threads": [
        (1, None, 1, 0),
        (2, 1, 1, 1),
        (3, 1, 1, 1),
        (4, 3, 1, 2),
        (5, None, 5, 0),
        (6, None, 6, 0),
    ],
    "mention_inbox user_id message_id answered_at": [
        (1, 2, None),
        (1, 3, None),
        (2, 1, at(1800)),
        (2, 4, None),
    ],
    "mention_influence": [(1, pytest.approx(0.5), 1), (2, pytest.approx(0.5), 1)],
    "user_communities": [(1, 1, 2), (2, 1, 2)],
    "copy_paste_rings": [(1, 1, 2, 1), (9, 1, 2, 1)],
    "message_authors id username": [(1, "ann"), (2, "bob"), (3, "bob"), (6, "ann")],
    "orphan_messages": [(4, "user", 9), (5, "room", 7), (5, "user", 9), (6, "room", 7)],
    "room_summary": [
        ("dev", "<Dev>", 0, 0, None, None, None, None),
        ("lobby", "Lobby", 4, 3, at(0), at(3606), None, "@bob"),
    ],
    "transcript_export n_messages transcript": [
        (0, ""),
        (
            4,
            "<p>ann</p><p>@bob &lt;&#x27;&amp;lt;&#x27;&gt;</p>\n"
            + "<p>bob</p><p>@ann @Bo, hi</p>\n" * 2
            + "<p></p><p>@bob</p>",
        ),
    ],
    "delete_impact": [
        ("room", 1, 4, False),
        ("room", 2, 0, False),
        ("user", 1, 2, True),
        ("user", 2, 2, False),
        ("user", 3, 0, False),
    ],
    "history_refresh id change new_position": [
        (1, "removed", None),
        (2, "moved", 1),
        (3, "moved", 2),
        (4, "moved", 3),
    ],
    "activity_rollup level n_messages n_authors": [
        ("all", 6, 3),
        *[
            (level, *counts)
            for level in ("day", "room", "room_day")
            for counts in ((2, 2), (4, 3))
        ],
    ],
    "active_users_rolling": [(TUESDAY, 3, 3, 3), (WEDNESDAY, 2, 3, 3)],
    "retention_cohorts": [(date(2024, 12, 9), 17, 2, 2, 1.0)],
    "user_summary": [
        (1, 2, 2, 2, 2, 1, at(SECONDS_PER_DAY)),
        (2, 2, 1, 1, 1, 1, at(1805)),
        (3, 0, 0, 0, 0, None, None),
    ],
    "top_posters": [("lobby", 1, "bob", 2, 0.5), ("lobby", 2, "ann", 1, 0.25)],
}

TRAFFIC_TABLES = {
    "messages": [
        (0, 3, 1, "calm", at(-14 * SECONDS_PER_DAY)),
        *[(user_id, 1, user_id, "Tea tea", at(0)) for user_id in range(1, 11)],
        *[
            (20 + user_id, 2, user_id, "cake" * (user_id > 8), at(0))
            for user_id in range(8, 13)
        ],
    ],
    "frames": [make_frame(frame_id, 4 * frame_id, "") for frame_id in range(16)],
}
TRAFFIC_EXPECTED = {
    "related_rooms": [(1, 2, 3, 0.25)],
    "room_traffic_spikes": [(1, TUESDAY, 10, 0.0, 0.0)],
    "trending_terms": [(date(2025, 4, 7), 1, "tea", 10, 0, 11.0)],
    "approx_frequent_terms": [("cake", 4, 25), ("calm", 1, 25), ("tea", 20, 25)],
    "stream_flood_alerts": [("sender", at(0), 15, at(0), at(56))],
}

# Each key is a job name followed by the columns to compare (all columns if none are listed).
CASES = [
    pytest.param(tables, key.split(), expected, id=key.split()[0])
    for tables, expected_results in [
        (SERVICE_TABLES, SERVICE_EXPECTED),
        (CONVERSATION_TABLES, CONVERSATION_EXPECTED),
        (TRAFFIC_TABLES, TRAFFIC_EXPECTED),
    ]
    for key, expected in expected_results.items()
]


@pytest.mark.parametrize(("tables", "names", "expected"), CASES)
def test_job_output_matches_expected_rows(spark, tmp_path, tables, names, expected):
    job_name, *columns = names
    data_dir = write_tables(tmp_path, rooms=ROOMS, users=USERS, **tables)
    assert collect_sorted_rows(JOBS[job_name](spark, data_dir), *columns) == expected
