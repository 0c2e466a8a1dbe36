"""Tests for license notice detection in synthetic text against exact shingle containment."""

import random
import re

import pytest

from chatloom.llm.license_notices import NOTICES
from chatloom.llm.licenses import required_bands, scan_licenses
from tests.llm.corpus import documents, sort_rows, random_text
from tests.support import collect_sorted_rows


def shingles(text: str) -> set[tuple]:
    terms = re.findall(r"[^\W_]+", text.lower())
    return set(zip(terms, terms[1:], terms[2:]))


def test_identifies_each_license_regardless_of_position(spark):
    cases = [
        (
            f"{random_text(0, n_before)} {notice.upper().replace(' ', chr(10), 2)} {random_text(1, n_after)}",
            [name],
        )
        for name, notices in NOTICES.items()
        for notice in notices
        for n_before, n_after in [(0, 0), (1, 9), (30, 0)]
    ]
    cases += [
        (text, [])
        for text in (None, "", "all rights", "licensed under the", random_text(2, 999))
    ]
    long_text = f"{random_text(3, 100_000)} {NOTICES['MIT'][0] * 2} {NOTICES['ISC'][0]}"
    cases.append((long_text, ["ISC", "MIT"]))
    rows = [*enumerate(cases), (None, cases[0]), (0, cases[0]), (0, cases[-2])]
    result = scan_licenses(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in rows])
    )
    expected = sort_rows([(doc_id, names) for doc_id, (_, names) in rows])
    assert collect_sorted_rows(result, "doc_id", "licenses") == expected


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    template = random_text("template", 42)
    rng = random.Random(0)
    rows = []
    expected = []
    for doc_id in range(300):
        terms = template.split()
        for position in rng.sample(range(len(terms)), rng.randrange(5)):
            terms[position] = rng.choice(["", "other", f"{terms[position]} more"])
        text = f"{random_text(doc_id, doc_id % 7)} {' '.join(terms)} {random_text(-doc_id, 20)}"
        containment = len(shingles(text) & shingles(template)) / len(shingles(template))
        rows.append((doc_id, text))
        expected.append((doc_id, [containment] if containment >= 0.8 else []))
    result = scan_licenses(documents(spark, rows), {"made-up": [template]})
    assert (
        collect_sorted_rows(result.select("doc_id", "matches.containment")) == expected
    )


def test_reports_match_position_without_python_udfs(spark, capsys):
    result = scan_licenses(
        documents(spark, [(1, "Some words first. All rights reserved!")])
    )
    assert result.first().matches == [(3, 3, "LicenseRef-All-Rights-Reserved", 1.0)]
    result.explain()
    assert "Python" not in capsys.readouterr().out


def test_required_bands_cover_worst_case_window():
    assert required_bands(4, 40, 1.0, 0.999) == 1
    assert required_bands(4, 5, 0.8, 0.999) == 16 < required_bands(4, 5, 0.8, 0.9999)


def test_rejects_notice_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), {"short": ["public domain"]})


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
