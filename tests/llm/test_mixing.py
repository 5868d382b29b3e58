"""Source mix: targets, balanced rates and whole copies."""

from __future__ import annotations

from collections import Counter

import pytest

from flightops.llm import mixing
from tests.llm.conftest import prose


def test_targets_refill_under_the_cap():
    sizes = {"b": 1000, "a": 10, None: 500, "c": 0}
    got = mixing.shared_targets(sizes)  # weights: a 1, b 2, c 3, null 1
    assert got == pytest.approx({"a": 30, "c": 0, "b": 1480 * 2 / 3, None: 1480 / 3})
    assert mixing.shared_targets({}) == {}


def test_overlapping_constraints(spark):
    cells = spark.createDataFrame([("a", "x", 100), ("a", "y", 300), ("b", "x", 200), ("b", None, 50)],
                                  "source string, lang string, tokens long")
    targets = {"source": {"a": 500.0, "b": 150.0}, "lang": {"x": 250.0}}
    rows = mixing.balance(cells, targets).collect()
    for column, wanted in targets.items():
        for value, tokens in wanted.items():
            assert sum(r.tokens * r.rate for r in rows if r[column] == value) == pytest.approx(tokens, rel=1e-4)


def test_copies_meet_targets(spark, documents):
    rows = [(i, " ".join(prose(i, 5 + i * 37 % 400)), "abcde"[i % 3] if i % 10 else None) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "", "b"), (None, "one two", "a"), (5, "five", "e"), (5, "five", "e")]
    docs = documents(rows)
    taken = mixing.mixed(docs).collect()
    assert len(taken) == len(rows)
    sums = Counter()
    for r in taken:
        assert 0 <= r.copies <= 3
        sums[r.source] += r.copies * r["size"]
    for source, target in {(r.source, r.target) for r in taken}:
        assert abs(sums[source] - target) <= max(10, target / 1000)
    again = mixing.mixed(docs.repartition(5)).collect()
    assert sorted(map(str, taken)) == sorted(map(str, again))
    mix = mixing.mix_documents(docs)
    assert mix.columns == [*docs.columns, "copies"]
    assert mixing.mix_documents(documents([])).count() == 0


def test_thousands_of_sources(documents):
    rows = [(i, " ".join(prose(i, 3 + i % 17)), f"site{i % 5000}") for i in range(12_000)]
    taken = mixing.mixed(documents(rows)).collect()
    assert len(taken) == len(rows) and len({r.source for r in taken}) == 5000
    assert sum(r.copies * r["size"] for r in taken) == pytest.approx(sum(r.target for r in {r.source: r for r in taken}.values()), rel=0.1)


def test_targets_that_contradict_each_other(spark):
    cells = spark.createDataFrame([("a", "x", 100)], "source string, lang string, tokens long")
    [row] = mixing.balance(cells, {"source": {"a": 200.0}, "lang": {"x": 100.0}}).collect()
    assert 1 <= row.rate <= 2
    assert mixing.balance(cells, {}).first().rate == 1
