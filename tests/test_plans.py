"""Tests for the physical plan properties that job performance depends on."""

import re

import pytest

from chatloom.jobs import JOBS
from chatloom.messaging.audits import has_markup
from chatloom.messaging.frames import decode_frames
from chatloom.operators.incremental import filter_new_records
from chatloom.plans.exports import build_user_message_export
from chatloom.plans.history_refresh import rebuild_histories
from chatloom.session import settings
from chatloom.sources.store import Store
from chatloom.sources.tables import read_table, read_tables


@pytest.fixture(params=["10m", "-1"], ids=["broadcasts", "no broadcasts"])
def plan_of(spark, capsys, request):
    """Yield a function that returns a physical plan's operator details, from the scans up."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out.partition("\n\n")[2]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield explain


def test_room_history_uses_top_k_with_predicate_pushdown(spark, awkward_dir, plan_of):
    plan = plan_of(JOBS["room_history"](spark, awkward_dir))
    assert "EqualTo(room_id,-3)" in plan and "TakeOrderedAndProject" in plan
    assert plan.count("In(id,") == 2


@pytest.mark.parametrize(
    "name", ["room_history_all", "room_page_serve", "room_summary"]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, awkward_dir, plan_of, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(JOBS[name](spark, awkward_dir))
    )


def count_content_shuffles(plan: str) -> int:
    return len(re.findall(r"\) Exchange\nInput .*content#", plan))


def test_history_rebuild_limits_rows_before_shuffle_and_joins_content_last(
    spark, awkward_dir, plan_of
):
    messages, rooms = read_tables(spark, awkward_dir, "messages", "rooms")
    plan = plan_of(rebuild_histories(messages, rooms.select("id").toDF("room_id"), {}))
    assert plan.index("row_number(), 25, Partial") < plan.index(
        "hashpartitioning(room_id"
    )
    assert count_content_shuffles(plan) <= 1


def test_export_shuffles_content_at_most_once_before_sort(spark, awkward_dir, plan_of):
    export_df = build_user_message_export(
        *read_tables(spark, awkward_dir, "messages", "users", "rooms")
    )
    assert count_content_shuffles(
        plan_of(export_df.orderBy("username", "position"))
    ) in (1, 2)


def test_room_pagination_uses_top_k(spark, awkward_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        JOBS["room_page"](spark, awkward_dir, page=2, size=3)
    )


@pytest.mark.parametrize("name", ["room_page_serve", "room_scrollback", "user_summary"])
def test_unused_content_column_is_pruned(spark, awkward_dir, plan_of, name):
    assert "content" not in plan_of(JOBS[name](spark, awkward_dir))


def test_decoded_frame_filter_runs_before_shuffle_without_reparsing_json(
    spark, awkward_dir, plan_of
):
    frames = read_table(spark, awkward_dir, "frames")
    plan = plan_of(decode_frames(frames, only=has_markup()))
    assert plan.index(") Filter") < plan.index(") Exchange")
    assert (
        plan.count("from_json") == plan_of(decode_frames(frames)).count("from_json") > 0
    )


def test_delivery_join_uses_block_key_without_broadcast(spark, awkward_dir, plan_of):
    plan = plan_of(JOBS["visible_deliveries"](spark, awkward_dir))
    assert (
        re.search(r"Left keys \[2\]: \[url_room#\d+, _block#", plan)
        and "Broadcast" not in plan
    )


def test_batch_time_range_is_pushed_down_to_ledger_scan(spark, awkward_dir, plan_of):
    requests = read_table(spark, awkward_dir, "requests")
    with Store(spark).transaction() as store:
        store.append("ledger", requests)
    plan = plan_of(filter_new_records(store, "ledger", requests, ["request_id"], "ts"))
    assert "GreaterThanOrEqual(ts," in plan and "LessThanOrEqual(ts," in plan


def test_search_pushes_down_matching_message_ids(spark, awkward_dir, plan_of):
    assert "In(id," in plan_of(JOBS["message_search"](spark, awkward_dir))
