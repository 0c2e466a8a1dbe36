"""Helpers for building input directories and comparing results."""

import importlib
import json
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from chatloom.jobs import JOBS
from chatloom.session import SLICE_ROWS, TASK_ROWS
from chatloom.sources.schemas import SCHEMAS

START = datetime(2025, 4, 8, 18, 50, tzinfo=UTC)

# Exercises the large-input code paths with a few hundred rows, in a non-UTC session time zone.
LARGE_SCALE_CONF = {
    SLICE_ROWS: "5",
    TASK_ROWS: "6",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_frame(
    frame_id: int,
    offset_seconds: float,
    text: str,
    username: str = "ann",
    room: str = "lobby",
    **overrides: str,
) -> tuple:
    """Build a ``frames`` row with a valid payload and no logging delay."""
    payload = json.dumps({"message": text, "username": username, "room": room})
    url_room = overrides.get("url_room", room)
    channel_id = overrides.get("channel_id", "sender")
    return (
        frame_id,
        url_room,
        at(offset_seconds),
        payload,
        channel_id,
        at(offset_seconds),
    )


def event(
    channel_id: str, action: str, offset_seconds: float, url_room: str = "lobby"
) -> tuple:
    """Build a ``conn_events`` row with no session key."""
    return channel_id, url_room, action, at(offset_seconds), None, at(offset_seconds)


def user(user_id: int, username: str) -> tuple:
    """Build a ``users`` row for an active account."""
    return user_id, username, True, at(-(10**7)), None


def add_file(data_dir: Path | str, table: str, rows: Sequence[tuple]) -> None:
    """Append one Parquet file to a table in an input directory."""
    schema = to_arrow_schema(SCHEMAS[table])
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    # The underscore prefix hides the file from running streams until it is complete and renamed.
    staging_path = path / f"_{len(list(path.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), staging_path)
    staging_path.rename(path / staging_path.name.removeprefix("_"))


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to ``data_dir``. Unspecified tables are written empty."""
    for table in SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's reference query from its package's ``sql`` module, or None if it has none."""
    package = JOBS[job_name].__module__.rpartition(".")[0]
    if package == "chatloom.models":
        return None
    return getattr(importlib.import_module(f"{package}.sql"), job_name.upper(), None)


def run_sql(data_dir: str, sql: str, **views: DataFrame) -> pa.Table:
    """Run a DuckDB query over the input tables, registering keyword DataFrames as named views."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        for name, df in views.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting only ``columns``."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the query result, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    expected_rows = [
        tuple(
            pytest.approx(value, 1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in collect_sorted_rows(expected)
    ]
    assert collect_sorted_rows(actual) == expected_rows
    return len(expected_rows)
