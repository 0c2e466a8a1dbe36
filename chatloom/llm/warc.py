"""Write and read WARC 1.1 archives, deduplicating large payloads.

Only headers are shuffled by payload digest. One capture of each payload becomes a ``response``
record, and the others become ``revisit`` records that reference it. All file I/O goes through
Spark, so any Hadoop file system is supported and retried tasks leave no partial output.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha1,
    struct,
)

from chatloom.llm.documents import join_annotations, text_bytes
from chatloom.operators.joins import join_summary
from chatloom.sources.files import Folder
from chatloom.sources.scratch import materialize

# WARC format constants.
_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"

_PAGE_ID = "Page-Id"
_BYTES_PER_BATCH = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "stated_digest": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)
_RECORD_DDL = (
    "record_id string, record_type string, page_id bigint, url string, date string, "
    "stated_digest string, original_id string, payload binary"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``*.warc.gz`` files in a new directory.

    Among identical payloads of at least ``min_bytes``, the one with the largest ``page_id`` becomes
    the response, with ties broken by the largest ``url``. ``html`` may be string or binary, so
    restored pages can be archived again. Each record is a separate gzip member, dated
    ``captured_at`` (default: now).

    Null html becomes an empty payload, a null url becomes ``about:blank``, and null ids sort first.
    Duplicate rows produce duplicate records. Empty input produces no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = coalesce(make_valid_utf8("url"), lit("about:blank"))
    captures = pages.select(
        struct(col("page_id").cast("bigint").alias("page_id"), url.alias("url")).alias(
            "page"
        ),
        text_bytes("html").alias("payload"),
    )
    headers = materialize(
        captures.filter(F.length("payload") >= min_bytes).select(
            "page", sha1("payload").alias("digest")
        )
    )
    originals = headers.groupBy("digest").agg(F.max("page").alias("original"))
    revisits = (
        join_summary(headers, originals, "digest")
        .filter(col("page") != col("original"))
        .select(struct("page", "digest").alias("key"), "original")
        .distinct()
    )

    @arrow_udf("binary")
    def encode_records(
        page: pa.Array, payload: pa.Array, original: pa.Array
    ) -> pa.Array:
        rows = zip(page.to_pylist(), payload.to_pylist(), original.to_pylist())
        return pa.array(
            [_gzip_record(_serialize_record(*row, date)) for row in rows], pa.binary()
        )

    join_key = struct("page", sha1("payload").alias("digest"))
    lines = join_annotations(captures, join_key, revisits).select(
        encode_records("page", "payload", "original")
    )
    lines.toDF("line").select(col("line").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    output_folder = Folder(pages.sparkSession, output_dir)
    for name in output_folder.names():
        if name.endswith(".txt"):
            output_folder.rename(name, name.removesuffix(".txt") + ".warc.gz")


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from a directory, streaming each ``*.warc.gz`` file.

    Returns ``record_id, record_type, page_id, url, date, stated_digest, original_id`` and the
    ``payload`` without HTTP headers. Other record types are skipped; corrupt records raise an error.
    """
    fragments = spark.read.text(
        input_dir, lineSep=_MAGIC.decode(), pathGlobFilter="*.warc.gz"
    )
    columns = col("_metadata.file_path"), col("value").cast("binary")
    return fragments.select(*columns).mapInArrow(_parse_batches, _RECORD_DDL)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's payload size and digest, resolving revisits to their responses.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``. The digest is
    the SHA-1 of the stored bytes, and ``refers_to`` is the response's ``page_id``. The size, digest
    and ``refers_to`` are null for a revisit with no matching response in ``records``.
    """
    payload_stats = F.length("payload").cast("bigint").alias("n_bytes"), sha1(
        "payload"
    ).alias("sha1")
    headers = records.withColumn("content", struct(*payload_stats)).drop("payload")
    return _with_original_content(materialize(headers)).select(
        "page_id",
        col("content.n_bytes").alias("payload_bytes"),
        col("content.sha1").alias("payload_digest"),
        *("record_type", "refers_to", "url"),
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Reconstruct ``page_id, url, html`` rows from WARC records, with ``html`` as binary."""
    restored = _with_original_content(records.withColumnRenamed("payload", "content"))
    return restored.select("page_id", "url", col("content").alias("html"))


def _with_original_content(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``content`` from the response with the same ``stated_digest``."""
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    originals = responses.groupBy("stated_digest").agg(
        F.max(struct(col("page_id").alias("refers_to"), "content")).alias("original")
    )
    revisits = join_summary(
        records.filter(is_revisit).drop("content"),
        originals.select("stated_digest", "original.*"),
        "stated_digest",
        "left",
    )
    return revisits.unionByName(responses, allowMissingColumns=True)


def _serialize_record(
    page: dict, payload: bytes, original: dict | None, date: str
) -> bytes:
    """Serialize a response record, or a revisit record referencing ``original`` if it is given."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_PUNCTUATION),
        "WARC-Payload-Digest": digest,
        _PAGE_ID: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_PUNCTUATION),
            "WARC-Refers-To-Date": date,
        }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _record_id(page: dict, digest: str, date: str) -> str:
    capture_key = f"{page['url']} {page['page_id']} {digest} {date}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, capture_key)}>"


def _serialize_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _gzip_record(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which the writer's line separator restores.

    That byte is the most significant byte of the uncompressed length. When it is nonzero (records
    of 16 MiB or more), an empty gzip member is appended to supply the trailing zero.
    """
    member = gzip.compress(record, compresslevel=4, mtime=0)
    if member[-1]:
        member += gzip.compress(b"", mtime=0)
    return member[:-1]


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fragments = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    rows, n_bytes = [], 0
    for fields, block in _reassemble_records(fragments):
        if fields.get("warc-type") in ("response", "revisit"):
            rows.append(_record_to_row(fields, block))
            n_bytes += len(block)
        if n_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _reassemble_records(
    fragments: Iterator[tuple[str, bytes]],
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block from files split on the magic bytes.

    The magic bytes can also occur inside a URL or payload, so record boundaries are determined
    from the blank line after the header and the declared ``Content-Length``.
    """

    def read_continuation(path: str) -> bytes:
        next_path, next_fragment = next(fragments, (None, b""))
        if next_path != path:
            raise ValueError(f"{path} ends inside a record")
        return _MAGIC + next_fragment

    for path, fragment in fragments:
        if not fragment:
            continue
        while _BLANK_LINE not in fragment:
            fragment += read_continuation(path)
        header, _, rest = fragment.partition(_BLANK_LINE)
        lines = (
            line.partition(":")
            for line in header.decode(errors="replace").split("\r\n")[1:]
        )
        fields = {name.lower(): value.strip() for name, _, value in lines}
        if not fields.get("content-length", "").isdigit():
            raise ValueError(f"{path} has a record without a length")
        length = int(fields["content-length"])
        block = bytearray(rest)
        while len(block) < length + len(_BLANK_LINE):
            block += read_continuation(path)
        if block[length:].strip(_BLANK_LINE):
            raise ValueError(f"{path} has a record that is longer than it states")
        yield fields, bytes(block[:length])


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    page_id = fields.get(_PAGE_ID.lower())
    is_http = fields.get("content-type", "").startswith("application/http")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "stated_digest": fields.get("warc-payload-digest"),
        "original_id": fields.get("warc-refers-to"),
        "payload": block.partition(_BLANK_LINE)[2] if is_http else block,
    }
