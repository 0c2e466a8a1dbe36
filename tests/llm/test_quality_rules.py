"""Tests for quality metrics against reference counts, and for boilerplate removal on synthetic hosts."""

import random
import re
from collections import Counter

from chatloom.llm import quality_rules
from chatloom.llm.quality_rules import QualityThresholds, apply_quality_rules
from chatloom.sources.scratch import materialize
from tests.llm.corpus import documents, edited, sort_rows, random_text, words
from tests.support import collect_sorted_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_base_metrics_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "a ",
        "😀#",
        "\n",
        "\r\n",
        "\x0b",
        " ",
        "<|> ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)]
    texts += [
        None,
        "",
        " \n \n",
        "x " * 5,
        "x " * 6,
        "x " * 50_000,
        random_text("long", 100_000),
    ]
    texts += [
        f"a b c d e {random_text(0, n_filler_words)} a b c d e"
        for n_filler_words in (39, 40)
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, texts[1]), (1, "another text")]
    expected = sort_rows([(doc_id, *reference_metrics(text)) for doc_id, text in rows])
    assert (
        collect_sorted_rows(
            apply_quality_rules(documents(spark, rows)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )


def test_removes_host_boilerplate_and_rejects_documents_left_too_short(spark):
    footer = random_text("footer", 20)
    variants = [
        f" {footer.upper()}  p. {n}\r" if n % 2 else f"{footer}\tp. 7" for n in range(6)
    ]
    rows = [
        (n, f"{random_text(n, 12)}\n\n{line}\nend{'s' * n}", "en")
        for n, line in enumerate(variants)
    ]
    rows += [
        rows[0],
        (6, f"{variants[0]}\nhi\n{variants[1]}"),
        (7, rows[0][1], "en", "elsewhere"),
    ]
    result = apply_quality_rules(documents(spark, rows))
    expected = [
        (n, [2], f"{random_text(n, 12)}\n\nend{'s' * n}", True) for n in (0, *range(6))
    ]
    expected += [(6, [0, 2], "hi", False), (7, [], rows[0][1], True)]
    assert (
        collect_sorted_rows(result, "doc_id", "removed_lines", "clean_text", "kept")
        == expected
    )


def test_keeps_exact_duplicates_and_lines_within_thresholds(spark):
    rows = [(n, random_text("copied", 30)) for n in range(50)]
    rows += [
        (50 + n, f"{random_text(n, 30)}\nin five documents" + "\nin one" * 2)
        for n in range(5)
    ]
    rows += [(60 + n, f"{random_text(-n - 1, 30)}\nin half of them") for n in range(6)]
    result = apply_quality_rules(
        documents(spark, rows), QualityThresholds(max_line_share=0.5)
    )
    assert set(collect_sorted_rows(result, "removed_chars", "kept", "host")) == {
        (0, True, "host")
    }


def test_removes_rare_footers_and_keeps_one_near_duplicate_on_large_host(spark):
    footer, rare_footer, below_threshold_footer = (
        random_text(name, 20) for name in ("footer", "rare", "too rare")
    )
    body = f"{random_text('first', 80)}\n{random_text('second', 80)}"
    clean = {n: random_text(n, 30) for n in range(8000)}
    clean |= {n: f"{clean[n]}\n{below_threshold_footer}" for n in range(200, 205)}
    texts = clean | {n: f"{clean[n]}\n{footer}" for n in range(20)}
    texts |= {n: f"{clean[n]}\n{rare_footer}" for n in range(100, 106)}
    texts |= {n: f"{body}\n{random_text(n, 3)}\n{footer}" for n in range(9000, 9040)}
    texts |= {9999: f"{footer}\nhi"}
    result = apply_quality_rules(documents(spark, list(texts.items()))).filter("kept")
    expected = clean | {9000: f"{body}\n{random_text(9000, 3)}"}
    assert (
        set(collect_sorted_rows(result, "doc_id", "clean_text")) ^ set(expected.items())
        == set()
    )


def test_retained_near_duplicate_passes_base_rules(spark):
    body = random_text("body", 200)
    rows = [(0, f"{body}\n{'a ' * 60}")]
    rows += [(n, f"{body}\n{random_text(n, 3)}") for n in (None, *range(1, 9))]
    result = apply_quality_rules(documents(spark, rows)).filter("kept")
    assert collect_sorted_rows(result, "doc_id", "clean_text") == [rows[2]]


def test_near_duplicates_are_not_reduced_to_their_edited_lines(spark):
    base = "\n".join(random_text(n, 60) + " " for n in range(3))
    rows = [(n, edited(base, n, 1)) for n in range(30)]
    result = apply_quality_rules(documents(spark, rows)).filter("kept")
    assert collect_sorted_rows(result, "doc_id", "clean_text") == rows


def test_filter_computes_metrics_once_without_python_udfs(spark, small_dir, capsys):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    apply_quality_rules(docs).filter("kept").explain()
    plan = capsys.readouterr().out
    assert plan.count("[#*$%&|<>]") == 1 and "Python" not in plan


def test_evaluates_edge_case_rows_without_shuffling_text(spark, as_if_huge, capsys):
    body = random_text("body", 200)
    rows = [(n, f"{body}\n{random_text(n, 3)}") for n in (None, *range(1, 7))]
    rows += [rows[1], rows[2], (2, random_text("other", 20)), (7, None), (8, "")]
    result = apply_quality_rules(materialize(documents(spark, rows).drop("a.b")))
    report = result.select("doc_id", "removed_lines", "kept", *METRIC_COLUMNS)
    report.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)

    expected = [(n, [0], False) for n in (None, 2, *range(2, 7))]
    expected += [
        (1, [], True),
        (1, [], True),
        (2, [], True),
        (7, [], False),
        (8, [], False),
    ]
    assert collect_sorted_rows(report, "doc_id", "removed_lines", "kept") == sort_rows(
        expected
    )


def test_sketches_are_not_shuffled_per_line(spark, as_if_huge, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(quality_rules, "materialize", explain_and_materialize)
    body = "\n".join(random_text(f"line {name}", 50) for name in "abcd")
    rows = [(n, f"{body}\n{random_text(n, 3)}") for n in (None, *range(1, 7))]
    rows += [rows[1], rows[2], (2, random_text("other", 20)), (7, None), (8, "")]
    result = apply_quality_rules(documents(spark, rows))
    shuffles = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: (.*)", capsys.readouterr().out
    )
    sketch_keys = [keys for columns, keys in shuffles if "sketch#" in columns]
    assert sketch_keys and not any("line_hash" in keys for keys in sketch_keys)

    expected = [(n, [0, 1, 2, 3], False) for n in (None, 2, *range(2, 7))]
    expected += [
        (1, [], True),
        (1, [], True),
        (2, [], True),
        (7, [], False),
        (8, [], False),
    ]
    assert collect_sorted_rows(result, "doc_id", "removed_lines", "kept") == sort_rows(
        expected
    )


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
