"""Tests for the pipeline stages, using a corpus with a targeted case per stage and an empty corpus."""

from collections import Counter

import pytest

import corpus_pipeline
from chatloom.llm.jobs import TOKEN_VOCABULARY
from chatloom.llm.vocabulary import read_ranks, vocabulary_file
from chatloom.sources.scratch import materialize
from tests.llm.corpus import documents, edited, sort_rows, random_text, words
from tests.support import collect_sorted_rows

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    clean = {doc_id: random_text(doc_id, 200) for doc_id in range(12)}
    passage = random_text("passage", 90)
    texts = clean | {
        doc_id: f"{clean[doc_id]}\nHome | Contact" for doc_id in range(2, 10)
    }
    texts |= {10: f"{clean[10]}A{passage}", 11: f"{clean[11]}B{passage}"}
    texts |= {20: "too short", 21: "again and " * 50, 22: None}
    texts |= {30: clean[0], 31: edited(clean[1], 0, 2), 40: passage}
    docs = documents(spark, [(n, text, "en", "web") for n, text in texts.items()])
    outputs = []
    for stage in STAGES.values():
        docs = materialize(stage(spark, docs, str(tmp_path)))
        outputs.append(docs)

    assert all(output.columns == COLUMNS for output in outputs[:-1])
    filtered, deduplicated, trimmed, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in outputs[:-1]
    )
    assert dict(filtered) == clean | {n: texts[n] for n in (10, 11, 30, 31, 40)}
    assert dict(deduplicated).keys() == {*clean, 40}
    assert dict(trimmed) == clean | {10: clean[10] + "A", 11: clean[11] + "B"}
    assert sum(len(words(text)) for _, text in mixed) == 1.5 * 200 * len(clean)
    assert set(Counter(doc_id for doc_id, _ in mixed).values()) == {1, 2}
    pieces = read_ranks(vocabulary_file(TOKEN_VOCABULARY))
    encoded = collect_sorted_rows(outputs[-1], "doc_id", "token_ids")
    assert [
        (n, b"".join(pieces[i] for i in ids).decode()) for n, ids in encoded
    ] == mixed


def test_removes_duplicate_passages_over_fifty_words_regardless_of_byte_length(
    spark, tmp_path
):
    def make_single_letter_words(seed: str, n_words: int) -> str:
        return " ".join(
            word[0] for word in words(random_text(seed, n_words, "abcdefgh"))
        )

    over_limit = make_single_letter_words("over", 51)
    at_limit = make_single_letter_words("fifty", 50)
    long_word = random_text("long", 60, "abc")
    long_word = long_word.replace(" ", "-")
    texts = [
        f"één {over_limit}\ntwo",
        f"three\t{over_limit} four",
        over_limit,
        f"<{long_word}>",
        f"[{long_word}]",
    ]
    unchanged = [
        f"five {at_limit} six",
        f"seven {at_limit} eight",
        over_limit[:50],
        over_limit[50:],
        f"x{over_limit}",
    ]
    docs = documents(spark, list(enumerate(texts + unchanged))).coalesce(1)
    result = STAGES["suffix_array_dedup"](spark, docs, str(tmp_path))
    trimmed = [(0, "één \ntwo"), (1, "three\t four"), (3, "<>"), (4, "[]")]
    assert collect_sorted_rows(result, "doc_id", "text") == [
        *trimmed,
        *enumerate(unchanged, len(texts)),
    ]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("jaccard_join", [None, 1, 3, 4]),
        ("suffix_array_dedup", [None, 1, 2, 3, 3, 4]),
        ("source_mixing", [None, None, 3, 3, 3, 3, 4, 4]),
        ("byte_bpe", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, ids):
    rows = [
        (1, None),
        (2, ""),
        (None, random_text(0, 20), None, "a"),
        (4, random_text("long", 60_000)),
    ]
    rows += [(3, random_text(3, 20), "en", "a")] * 2
    result = STAGES[name](spark, documents(spark, rows), str(tmp_path))
    assert collect_sorted_rows(result, "doc_id") == sort_rows(
        [(doc_id,) for doc_id in ids]
    )


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
