"""Tests for the WARC file layout and write/read round trips."""

import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from chatloom.cli import main
from chatloom.llm import sql
from chatloom.llm.jobs import JOBS, page_archives
from chatloom.llm.warc import (
    read_records,
    resolve_revisits,
    restore_pages,
    write_archives,
)
from tests.llm.corpus import sort_rows
from tests.support import assert_matches_sql, collect_sorted_rows

LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic page whose content resembles WARC headers and record delimiters.
WARC_LIKE_PAYLOAD = (
    "WARC/1.1\r\nContent-Length: 2\r\n\r\nhi\r\n\r\nWARC/1.WARC/WARC/1.\0" * 30
)
PAGES = [
    *[
        (page_id, f"http://example.org/{page_id}", LARGE)
        for page_id in (3, 9, -1, None)
    ],
    *[(page_id, "http://example.org/", SMALL) for page_id in (10, 11)],
    *[(12, "http://example.org/twice", WARC_LIKE_PAYLOAD)] * 2,
    (13, "http://example.org/a b\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (14, None, None),
    (15, "http://example.org/empty", ""),
    (16, "http://example.org/huge", "long " * 3_400_000),
]
REFERS_TO = {3: 9, -1: 9, None: 9, 12: 13}


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return pages_df.withColumns(
        {name: lit(name) for name in ("page", "payload", "original", "key")}
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("warc") / "archives")
    write_archives(make_pages_df(spark, PAGES), archive_dir)
    return archive_dir


def test_revisits_resolve_to_the_response_with_the_largest_id(spark, archives):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        refers_to = REFERS_TO.get(page_id)
        record_type = "revisit" if refers_to else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                refers_to,
            )
        )
    resolved_df = resolve_revisits(read_records(spark, archives))
    assert collect_sorted_rows(resolved_df.drop("url")) == sort_rows(expected)


def test_each_record_is_a_gzip_member_and_large_payloads_are_deduplicated(
    spark, archives
):
    members = []
    for file in Path(archives).glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    records = list(filter(None, members))
    assert (
        len(records) == len(PAGES)
        and sum(LARGE.encode() in record for record in records) == 1
    )
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    headers = collect_sorted_rows(
        read_records(spark, archives), "page_id", "record_id", "original_id"
    )
    page_id_by_record = {record_id: page_id for page_id, record_id, _ in headers}
    assert {
        page_id: page_id_by_record[original_id]
        for page_id, _, original_id in headers
        if original_id
    } == REFERS_TO


def test_archives_can_be_restored_and_deduplicated_again(spark, archives, output_dir):
    write_archives(
        restore_pages(read_records(spark, archives)), output_dir, min_bytes=1
    )
    records_df = read_records(spark, output_dir)
    expected = sort_rows(
        [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    )
    assert collect_sorted_rows(restore_pages(records_df), "page_id", "html") == expected
    assert (10, "revisit") in collect_sorted_rows(
        records_df.select("page_id", "record_type")
    )


def test_url_may_contain_warc_record_marker(spark, output_dir):
    url = "http://example.org/WARC/1.1/WARC/1.WARC/1."
    write_archives(make_pages_df(spark, [(1, url, LARGE), (2, url, LARGE)]), output_dir)
    resolved_df = resolve_revisits(read_records(spark, output_dir))
    assert collect_sorted_rows(resolved_df, "page_id", "refers_to", "url") == [
        (1, 2, url),
        (2, None, url),
    ]


@pytest.mark.parametrize("rest", [b"", b"\r\n\r\ntoo short"])
def test_truncated_record_raises(spark, tmp_path, rest):
    # Synthetic record truncated in either its header or its content block.
    corrupted = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 99" + rest
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(corrupted))
    with pytest.raises(PythonException, match="ends inside a record"):
        read_records(spark, str(tmp_path)).collect()


def test_report_matches_reference_sql(spark, small_dir):
    assert (
        assert_matches_sql(
            page_archives(spark, small_dir), small_dir, sql.PAGE_ARCHIVES
        )
        > 0
    )


def test_cli_writes_archives_to_output_dir(spark, small_dir, output_dir):
    main(["page_archives", small_dir, "--output-dir", output_dir], JOBS)
    assert list(Path(output_dir).glob("*.warc.gz"))


def test_empty_table_produces_no_records(spark, output_dir):
    write_archives(make_pages_df(spark, []), output_dir)
    assert resolve_revisits(read_records(spark, output_dir)).collect() == []
