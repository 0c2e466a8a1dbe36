"""Tests for jobs against their reference SQL on typical and edge-case data, and on empty input."""

import pytest

from chatloom.jobs import JOBS
from tests.support import assert_matches_sql, get_reference_sql

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


def test_only_replay_approximate_and_model_jobs_lack_reference_sql():
    assert set(JOBS) - set(JOBS_WITH_SQL) == {
        *("room_changes_replay", "chat_event_replay"),
        *("approx_connection_durations", "approx_room_authors", "approx_spam_variants"),
        *(
            name
            for name, job in JOBS.items()
            if job.__module__.startswith("chatloom.models")
        ),
    }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_reference_sql_on_typical_data(spark, small_dir, name):
    assert_matches_sql(JOBS[name](spark, small_dir), small_dir, get_reference_sql(name))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_with_large_scale_conf(
    spark, awkward_dir, as_if_huge, name
):
    assert (
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), awkward_dir, get_reference_sql(name)
        )
        > 0
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_produce_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
