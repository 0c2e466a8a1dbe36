"""Tests for suffix arrays against ``sorted``, and for substring deduplication against brute force."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatloom.llm.arrays import lengths_to_offsets
from chatloom.llm.jobs import repeated_passages
from chatloom.llm.prefix_free import suffix_array
from chatloom.llm.repeats import _build_segments, remove_repeats
from tests.llm.corpus import documents, edited, sort_rows, random_text
from tests.support import collect_sorted_rows

SNIPPETS = [
    b"",
    b"a",
    b"\0",
    b"\xff",
    b"ab" * 9,
    *(random_text(n, 12).encode() for n in range(4)),
]


def reference_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = np.zeros(len(text) + 1, bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = True
        bounds = np.flatnonzero(np.diff(removal_mask, prepend=False)).tolist()
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((doc_id, retained_bytes, bounds[::2], bounds[1::2]))
    return sort_rows(results)


def removed(docs, *args, **kwargs) -> list[tuple]:
    result = remove_repeats(docs, *args, **kwargs)
    return collect_sorted_rows(
        result.select("doc_id", "kept", "spans.start", "spans.stop")
    )


def make_repetitive_rows() -> list[tuple]:
    passage = random_text("passage", 90)
    base = random_text("base", 400)
    at_limit = random_text("exact", 200, "abc")[:400]
    under_limit = random_text("short", 200, "abc")[:399]
    texts = [
        *(
            f"{random_text(n, n)} {passage} {random_text(-n, 40 - n)}"
            for n in range(40)
        ),
        *(edited(base, n, 3) for n in range(6)),
        *(
            f"<{at_limit}>",
            f"[{at_limit}]",
            f"<{under_limit}>",
            f"[{under_limit}]",
            under_limit[:200],
            under_limit[200:],
        ),
        *(
            "x" * 400,
            "y" * 401,
            "z" * 70_000,
            "the " * 100,
            "so " + "the " * 300,
            "ha " * 134,
        ),
        random_text("twice", 80) + " and again " + random_text("twice", 80),
        random_text("long", 30_000) + base[:777] + random_text("longer", 9000),
        *("", None, "\0" * 500),
    ]
    return [
        *enumerate(texts),
        (None, base),
        (1, random_text("other", 99)),
        *[(99, random_text("row", 99))] * 2,
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(SNIPPETS)).map(b"".join), min_size=1))
def test_suffix_array_sorts_all_suffixes(texts):
    texts = [b"start", *texts]
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    data = np.frombuffer(b"".join(texts), np.uint8)
    order = suffix_array(data, lengths_to_offsets([len(text) for text in texts]))
    assert [suffixes[position] for position in order] == sorted(suffixes)


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(400, 1 << 20), (400, 1500), (30, 1 << 20)]
)
def test_remove_repeats_matches_reference_regardless_of_bucket_size(
    spark, length, bucket_bytes
):
    rows = make_repetitive_rows()
    result = removed(documents(spark, rows), length, bucket_bytes=bucket_bytes)
    assert result == reference_remove_repeats(rows, length)


def test_periodic_text_is_shuffled_as_single_period(spark):
    texts = spark.createDataFrame([(1, b"the " * 10_000)], "key bigint, data binary")
    assert (
        sum(
            size
            for (size,) in collect_sorted_rows(_build_segments(texts, 400, 266), "size")
        )
        < 3 * 404
    )


def test_remove_repeats_matches_reference_on_sample_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").filter("doc_id < 300")
    assert removed(docs) == reference_remove_repeats(
        collect_sorted_rows(docs, "doc_id", "text"), 400
    )


def test_spans_can_expand_to_utf8_character_boundaries(spark):
    shared = random_text("shared", 99, "abc")
    docs = documents(spark, [(1, f"aé{shared}éb"), (2, f"cũ{shared}èd")])
    result = remove_repeats(docs, whole_characters=True)
    assert collect_sorted_rows(result, "kept", "data") == [
        (b"ab", "data"),
        (b"cd", "data"),
    ]


def test_report_counts_duplicate_passages_below_removal_threshold(spark, tmp_path):
    def make_numbered_words(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{n:02}" for n in range(n_words))

    passages = [
        make_numbered_words("a", 50),
        make_numbered_words("b", 51),
        make_numbered_words("c", 90),
        make_numbered_words("d", 101),
    ]
    rows = [
        (n, f"{delimiter} {text} {delimiter}")
        for n, text in enumerate(passages)
        for delimiter in "<>"
    ]
    docs = spark.createDataFrame(
        [*rows, (None, None), (None, None)], "doc_id bigint, text string"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report = repeated_passages(spark, str(tmp_path))

    counts = [
        (0, 203, 0, 0, 0),
        (1, 207, 0, 0, 203),
        (2, 363, 0, 0, 361),
        (3, 408, 406, 1, 406),
    ]
    assert collect_sorted_rows(report.drop("kept_sha256")) == sort_rows(
        [*counts, (None, 0, 0, 0, 0)] * 2
    )
    expected_rows = [*rows[:6], (3, "<<"), (3, ">>"), (None, ""), (None, "")]
    digests = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in expected_rows
    ]
    assert collect_sorted_rows(report, "doc_id", "kept_sha256") == sort_rows(digests)


def test_empty_input(spark):
    assert removed(documents(spark, [])) == []
