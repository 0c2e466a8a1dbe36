"""Compare the frame codec with Python's json module. All payloads are synthetic."""

import itertools
import json
import random

from pyspark.sql.functions import col

from chatloom.functions.wire import FIELDS, outbound_payload
from chatloom.messaging.frames import decode_frames
from tests.support import collect_sorted_rows


def reference_decode(payload: str) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        value = None
    if not isinstance(value, dict):
        return None, None, None, "malformed"
    fields = [value.get(name) for name in FIELDS]
    if not all(isinstance(field, str) for field in fields):
        return None, None, None, "bad_field"
    return *fields, "ok"


def generate_corrupted_payloads(count: int) -> list[str]:
    """Generate payloads by applying up to three random mutations to valid JSON frames."""
    valid_payloads = [
        '{"message":"hi","username":"ann","room":"dev"}',
        '{"message": "a\\n\\"\\u00e9]", "username": "", "room": "dev", "n": [1, {"room": null}]}',
        ' {"room":1,"message":{"a":1,"a":2},"username":"b","message":"7","room":"x","k":-1.5e3}\n',
    ]
    insertions = [
        *"{}[]\",:'\\ \n\t\x00\x0c0e.-+/é",
        ",0]",
        "null",
        "NaN",
        "\ufeff",
        "\u00a0",
        "//",
    ]
    rng = random.Random(0)
    payloads = []
    for _ in range(count):
        payload = rng.choice(valid_payloads)
        for _ in range(rng.randrange(4)):
            position = rng.choice(
                [0, len(payload), *rng.sample(range(len(payload)), 4)]
            )
            inserted = rng.choice(["", rng.choice(insertions), rng.choice(insertions)])
            payload = (
                payload[:position] + inserted + payload[position + rng.randrange(2) :]
            )
        payloads.append(payload)
    return payloads


def test_decoding_matches_strict_json_parser(spark):
    rows = list(enumerate(generate_corrupted_payloads(20_000)))
    decoded_df = decode_frames(
        spark.createDataFrame(rows, "frame_id bigint, payload string")
    )
    expected = [
        (frame_id, payload, *reference_decode(payload)) for frame_id, payload in rows
    ]
    assert collect_sorted_rows(decoded_df) == expected
    assert {row[-1] for row in expected} == {"ok", "bad_field", "malformed"}


def test_decoding_long_payloads_matches_strict_json_parser(spark):
    rows = list(
        enumerate(" " * 1000 + payload for payload in generate_corrupted_payloads(5000))
    )
    decoded_df = decode_frames(
        spark.createDataFrame(rows, "frame_id bigint, payload string")
    )
    assert collect_sorted_rows(decoded_df) == [
        (frame_id, payload, *reference_decode(payload)) for frame_id, payload in rows
    ]


def test_extra_fields_of_any_size_are_ignored(spark):
    status_by_extra_field = {
        '"deep": ' + "[" * 50_000 + "]" * 50_000: "ok",
        '"number": ' + "7" * 50_000: "ok",
        f'"{"k" * 60_000}": 1': "ok",
        '"room": ' + "7" * 1100: "bad_field",
        '"deep": ' + "[" * 1100 + "1,]" + "]" * 1099: "malformed",
    }
    payloads = [
        f'{{"message": "hi", "username": "a", "room": "b", {extra}}}'
        for extra in status_by_extra_field
    ]
    decoded_df = decode_frames(
        spark.createDataFrame(enumerate(payloads), ["frame_id", "payload"])
    )
    assert collect_sorted_rows(decoded_df, "frame_id", "status") == list(
        enumerate(status_by_extra_field.values())
    )


def test_encoding_matches_json_dumps_and_round_trips(spark):
    texts = [chr(code) for code in (*range(300), 0x2028, 0xFFFF, 0x10000, 0x10FFFF)]
    texts += map(
        "".join,
        itertools.product(["", "\\", '"', "u00AB", "«", "[", "]", "😀"], repeat=3),
    )
    texts += ["é" * 100_000, "\\" * 100_001, "plain " * 50_000]
    rows = [(frame_id, text, "Zoë", "a/b") for frame_id, text in enumerate(texts)]
    fields_df = spark.createDataFrame(rows, ["frame_id", *FIELDS])
    frames_df = fields_df.select("frame_id", outbound_payload().alias("payload"))

    assert collect_sorted_rows(frames_df) == [
        (row[0], json.dumps(dict(zip(FIELDS, row[1:])))) for row in rows
    ]
    decoded_df = decode_frames(frames_df).filter(col("status") == "ok")
    assert collect_sorted_rows(decoded_df, *fields_df.columns) == rows
