"""Tests for extreme text lengths, IDs and timestamps. Names, text and passwords are synthetic."""

from datetime import UTC, datetime

import pytest

from chatloom.accounts.lookalikes import lookalike_usernames
from chatloom.jobs import JOBS
from tests.support import (
    assert_matches_sql,
    at,
    event,
    make_frame,
    collect_sorted_rows,
    get_reference_sql,
    user,
    write_tables,
)

LOWEST, HIGHEST = -(2**63), 2**63 - 1
BOB = HIGHEST - 2  # Leaves just enough IDs for the two signups.
BEFORE_THE_EPOCH = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
FAR_FUTURE = datetime(2200, 1, 1, tzinfo=UTC)
FILLER = "é😀 " * 40_000


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write inputs whose long strings end with the significant content, to expose truncation."""
    padded = " " * 100_000 + "a" + " " * 100_000 + "b "
    return write_tables(
        tmp_path_factory.mktemp("extreme"),
        rooms=[(LOWEST, "Lobby", "lobby"), (HIGHEST, FILLER, "dev")],
        users=[user(LOWEST, "ann"), user(BOB, "bob")],
        messages=[
            (HIGHEST, LOWEST, LOWEST, FILLER + "@bob tonight", BEFORE_THE_EPOCH),
            (LOWEST, LOWEST, LOWEST, FILLER + "@bob tonight", BEFORE_THE_EPOCH),
            (0, LOWEST, LOWEST, FILLER + "@bob tonight!", BEFORE_THE_EPOCH),
            (1, LOWEST, BOB, FILLER + "@bob tonight", at(0)),
            (2, LOWEST, BOB, "@ann " + "x" * 200_000, FAR_FUTURE),
        ],
        frames=[
            make_frame(LOWEST, 0, FILLER + "<script"),
            make_frame(HIGHEST, 0, "y" * 200_000),
        ],
        conn_events=[
            event("a", "connect", 0),
            ("b", "lobby", "connect", BEFORE_THE_EPOCH, None, at(0)),
            ("b", "lobby", "disconnect", FAR_FUTURE, None, at(0)),
        ],
        requests=[
            (LOWEST, "k", BEFORE_THE_EPOCH, "/rooms/" + "p" * 200_000 + "/"),
            (HIGHEST, "k", FAR_FUTURE, "/rooms/lobby/"),
        ],
        signups=[
            (LOWEST, padded, padded, padded, FAR_FUTURE),
            (HIGHEST, "cat", FILLER, FILLER, BEFORE_THE_EPOCH),
        ],
        room_changes=[(LOWEST, HIGHEST, padded, padded, at(0))],
    )


@pytest.mark.parametrize(
    "name",
    [
        "activity_rollup",
        "conversation_bursts",
        "copy_paste_rings",
        "double_sends",
        "markup_exposure",
        "mention_inbox",
        "message_archive",
        "message_fanout",
        "message_search",
        "reply_threads",
        "room_change_validate",
        "room_feed",
        "room_history",
        "room_page_serve",
        "stream_page_to_socket",
        "stream_site_visits",
        "stream_user_register",
        "user_communities",
        "user_data_export",
        "user_summary",
    ],
)
def test_jobs_match_reference_sql_on_extreme_values(spark, data_dir, name):
    assert (
        assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, get_reference_sql(name)
        )
        > 0
    )


def test_detects_long_lookalike_usernames_differing_in_suffix(spark, tmp_path):
    names = ["ab" * 5000 + "c", "ab" * 5000 + "d", "AB" * 5000, "ab" * 5000 + "xy"]
    data_dir = write_tables(
        tmp_path, users=[user(*account) for account in enumerate(names)]
    )
    pairs = collect_sorted_rows(
        lookalike_usernames(spark, data_dir), "id_a", "id_b", "distance"
    )
    assert pairs == [(0, 1, 1), (0, 2, 1), (1, 2, 1)]
