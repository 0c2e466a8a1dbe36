"""Tests for the CLI and the parameters it forwards to jobs. All text is synthetic."""

from pathlib import Path

import pytest

from chatloom.cli import main
from chatloom.rooms.history import room_history
from chatloom.sources.store import Store
from chatloom.streaming.membership import with_member_counts
from tests.support import add_file, at, event, collect_sorted_rows, user, write_tables


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "input",
        rooms=[(room_id, "Room", f"room{room_id}") for room_id in range(1, 8)],
        users=[user(1, "ann")],
        messages=[
            (9, 2, 1, "Tea?", at(0)),
            (4, 2, 5, "tea, TEA", at(0)),
            (1, 2, 1, "teas", at(1)),
        ],
        conn_events=[
            event("a", "connect", 0),
            event("a", "disconnect", 60),
            event("b", "connect", 60),
        ],
    )


@pytest.mark.parametrize(
    ("command", "columns", "expected"),
    [
        (
            "room_history --slug room2 --limit 2",
            "position id username",
            [(1, 4, None), (2, 9, "ann")],
        ),
        ("room_history --slug Room2", "id", []),
        ("room_page --page 3 --size 3", "page position id", [(3, 1, 1)]),
        ("user_messages --username ann", "position id", [(1, 9), (2, 1)]),
        ("room_members_at --moment 2025-04-08T18:51", "channel_id", [("b",)]),
        ("room_members_at --moment 2025-04-08T20:50+02:00", "channel_id", [("a",)]),
        ("message_search --query TEA!", "position id n_hits", [(1, 4, 2), (2, 9, 1)]),
        ("message_search --query ?", "id", []),
    ],
)
def test_options_are_forwarded_to_job(
    spark, data_dir, tmp_path, command, columns, expected
):
    result_path = str(tmp_path / "result")
    main([*command.split(), data_dir, "--save", result_path])
    assert (
        collect_sorted_rows(spark.read.parquet(result_path), *columns.split())
        == expected
    )


def test_room_history_is_sorted_oldest_first(spark, data_dir):
    assert [row.id for row in room_history(spark, data_dir, "room2").collect()] == [
        4,
        9,
        1,
    ]


def test_stream_resumes_after_compaction(spark, data_dir, output_dir, capsys):
    command = [
        "stream_membership",
        data_dir,
        "--output-dir",
        output_dir,
        "--files-per-batch",
        "1",
    ]
    add_file(
        data_dir,
        "conn_events",
        [event("b", "disconnect", 70), event("c", "connect", 70)],
    )
    main(command)
    capsys.readouterr()

    main(["compact", output_dir])
    unused_dirs = capsys.readouterr().out.split()
    assert unused_dirs and all(Path(directory).is_dir() for directory in unused_dirs)
    assert len(Store(spark, output_dir).snapshot().folders("membership_changes")) == 1

    add_file(data_dir, "conn_events", [event("c", "disconnect", 80)])
    main(command)
    changes_df = with_member_counts(Store(spark, output_dir).read("membership_changes"))
    assert [
        row[-1] for row in collect_sorted_rows(changes_df, "ts", "action", "n_members")
    ] == [1, 2, 1, 2, 1, 0]
