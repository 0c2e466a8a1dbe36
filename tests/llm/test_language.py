"""Tests for language identification: the lattice against brute force, and held-out accuracy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from chatloom.llm.jobs import document_languages
from chatloom.llm.language import MAX_LANGUAGES, identify_language, train_language_model
from chatloom.llm.lattice import Lattice, PieceTrie
from tests.llm.corpus import documents, random_text
from tests.support import collect_sorted_rows

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"ba",
    b"aba",
    b"bbbb",
    "é".encode(),
]


def enumerate_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    words = ["a", "ababab", "bbbbbaé", "ba", "bbb"]
    weights = np.array([1, 2, 3, 4, 5])
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    log_likelihoods = []
    counts = np.zeros(len(PIECES))
    for word, weight in zip(words, weights):
        paths = list(enumerate_segmentations(word.encode()))
        path_probs = [piece_probs[path].prod() for path in paths]
        log_likelihoods.append(np.log(sum(path_probs)))
        for path, prob in zip(paths, path_probs):
            np.add.at(counts, path, weight * prob / sum(path_probs))

    lattice = Lattice(PieceTrie(PIECES), pa.array(words))
    assert lattice.log_likelihoods(np.log(piece_probs)) == pytest.approx(
        log_likelihoods
    )
    assert lattice.expected_counts(np.log(piece_probs), weights) == pytest.approx(
        counts
    )


def test_splitting_at_unspanned_boundaries_preserves_likelihoods_and_counts():
    trie = PieceTrie(PIECES)
    words = pa.array(["abaaébbbbxab", "a", "baab"])
    segments, word_indices = trie.stretches(words)
    assert b"|".join(segments.to_pylist()).decode() == "aba|a|é|bbbb|x|ab|a|ba|ab"
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES))))
    word_lattice = Lattice(trie, words)
    segment_lattice = Lattice(trie, segments)
    weights = np.array([1, 2, 3])
    log_likelihoods = np.bincount(
        word_indices, segment_lattice.log_likelihoods(log_probs)
    )
    assert log_likelihoods == pytest.approx(word_lattice.log_likelihoods(log_probs))
    counts = segment_lattice.expected_counts(log_probs, weights[word_indices])
    assert counts == pytest.approx(word_lattice.expected_counts(log_probs, weights))
    assert len(trie.stretches(words.filter([False] * 3))[0]) == 0


def test_held_out_accuracy(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = (
        document_languages(spark, small_dir).filter("held_out").join(docs, "doc_id")
    )
    pairs = collect_sorted_rows(held_out, "lang", "lang_pred")
    assert (
        len(pairs) > 100
        and np.mean([lang == predicted for lang, predicted in pairs]) > 0.97
    )


def test_handles_edge_case_texts(spark):
    rows = [
        (1, random_text(1, 99, "abc"), "early"),
        (2, random_text(2, 99, "xyz"), "late"),
        (3, "q", None),
    ]
    model = train_language_model(
        documents(spark, [*rows, rows[0], (None, None, "late")]), PIECES
    )
    expected = {
        None: "und",
        " \n": "und",
        "12 + ½ 😀": "und",
        "CAB": "early",
        "z" * 20_000: "late",
        random_text(3, 500, "abc") + random_text(4, 30_000, "xyz"): "late",
    }
    result = identify_language(
        documents(spark, [(None, text, "early") for text in expected]), model
    )
    for text, predicted, score in collect_sorted_rows(
        result, "text", "lang_pred", "score"
    ):
        assert predicted == expected[text] and (
            score == 0 if predicted == "und" else 0.9 < score <= 1
        )


def test_rejects_too_many_languages(spark):
    docs = documents(spark, [(n, "a", str(n)) for n in range(MAX_LANGUAGES + 1)])
    with pytest.raises(ValueError, match="different values"):
        train_language_model(docs, PIECES)


def test_empty_input(spark):
    model = train_language_model(documents(spark, []), PIECES, iterations=1)
    assert identify_language(documents(spark, []), model).collect() == []
    result = identify_language(documents(spark, [(1, "words")]), model)
    assert collect_sorted_rows(result, "lang_pred", "score") == [("und", 0.0)]
