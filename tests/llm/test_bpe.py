"""Tests for BPE encoding against tiktoken and for round-trip decoding."""

import random

import pytest
import tiktoken
from pyspark.sql.functions import lit

from chatloom.llm.bpe import SPLIT_PATTERN, decode, encode
from chatloom.llm.vocabulary import read_ranks, vocabulary_file
from tests.llm.corpus import documents, sort_rows, random_text
from tests.support import collect_sorted_rows

BYTES = [bytes([byte]) for byte in range(256)]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    pieces = read_ranks(vocabulary_file(name))
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\0\x1c\x85\xa0 　▁aé'sS0²ß漢😀́-=.",
        "'ll",
        "the",
        "  ",
        "<unk>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    texts += [
        None,
        "",
        "<|endoftext|>",
        "a" * 20_001,
        " " * 3000,
        "=" * 999,
        random_text(0, 50_000),
    ]
    code_points = [*range(0x800), *range(0xE000, 0x110000, 257)]
    texts += [f"{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points]
    rows = [*enumerate(texts), (None, "no id"), (1, texts[1])]

    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    tokenizer = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        (n, tokenizer.encode_ordinary(text or ""), (text or "").encode())
        for n, text in rows
    ]
    result = decode(encode(documents(spark, rows), pieces), pieces)
    assert collect_sorted_rows(result, "doc_id", "token_ids", "decoded") == sort_rows(
        expected
    )


def test_pre_token_in_vocabulary_is_not_split(spark):
    result = encode(documents(spark, [(1, "abc"), (2, "abca")]), [*BYTES, b"abc"])
    assert collect_sorted_rows(result, "doc_id", "token_ids") == [
        (1, [256]),
        (2, list(b"abca")),
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    docs = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    assert encode(docs, BYTES).first().token_ids == list("a�".encode())


def test_null_or_invalid_token_ids_decode_to_null(spark):
    token_lists = [[104, 105], [], None, [104, None], [256], [-1]]
    df = spark.createDataFrame(
        enumerate(token_lists), "doc_id int, token_ids array<int>"
    )
    decoded = [
        value
        for _, value in collect_sorted_rows(decode(df, BYTES), "doc_id", "decoded")
    ]
    assert decoded == [b"hi", b"", None, None, None, None]


def test_vocabulary_must_cover_every_byte(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        read_ranks(tmp_path / "ranks")


def test_empty_input(spark):
    assert decode(encode(documents(spark, []), BYTES), BYTES).collect() == []
