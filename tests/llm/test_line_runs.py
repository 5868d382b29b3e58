"""Repeated line runs against a plain search."""

from __future__ import annotations

import random

import pytest

from flightops.llm import line_runs
from tests.llm.conftest import prose


def plain_dedup(rows, size, words=10**9):
    """Drop every line inside a run of ``size`` lines that began earlier, or of fewer with
    ``words`` words."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        lines = text.split("\n")
        filled = [k for k, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for j in range(len(filled)):
            for length in range(1, min(size, len(filled) - j) + 1):
                run = tuple(lines[k] for k in filled[j:j + length])
                counts = length == size or len(" ".join(run).split()) >= words
                gone.update(filled[j:j + length] if run in seen and counts else [])
                seen.add(run)
        out[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_runs_match_plain_search(spark, documents, size):
    pick = random.Random(size)
    rows = [(i, "\n".join(pick.choice(["a", "b", "c", "", " ", f"u{pick.random()}"])
                          for _ in range(pick.randrange(1, 40)))) for i in range(60)]
    got = {r.row.doc_id: r.kept_text
           for r in line_runs.mark_repeats(documents(rows), size).collect()}
    assert got == plain_dedup(rows, size)


@pytest.mark.parametrize("size", [3, 6])
def test_long_runs_of_few_lines_match_plain_search(spark, documents, size):
    pick = random.Random(size)
    lines = ["a", "b c", "d e f", "g h i j k", "", "l " * 8]
    rows = [(i, "\n".join(pick.choice([*lines, f"u{pick.random()}"]) for _ in range(pick.randrange(1, 30))))
            for i in range(60)]
    rows.append((60, "\n".join(f"line {i % 700}" for i in range(3000))))
    got = {r.row.doc_id: r.kept_text for r in line_runs.mark_repeats(documents(rows), size, 9).collect()}
    assert got == plain_dedup(rows, size, 9)


def test_sorted_pairs_are_ranked_across_batches_and_partitions(spark):
    """One pair fills several partitions, and small batches cut others apart."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        pairs = [(5, 5)] * 150 + [(i // 3, 0) for i in range(60)] + [(1000 + i, 1) for i in range(40)]
        rows = spark.createDataFrame([(a, b, i, 0) for i, (a, b) in enumerate(pairs)], "a long, b long, key long, line int")
        ranked = line_runs._ranked(rows).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    order = sorted((p, i) for i, p in enumerate(pairs))
    firsts = {}
    for place, (pair, i) in enumerate(order):
        firsts.setdefault(pair, (place, i))
    assert {(r.key, r["rank"], r.later) for r in ranked} == {
        (i, firsts[p][0], firsts[p][1] != i) for i, p in enumerate(pairs) if pairs.count(p) > 1}


def test_odd_documents(spark, documents):
    text = "one\ntwo\nthree\nfour"
    rows = [(2, text), (1, "x\n" + text), (3, None), (4, ""), (5, "\n\n\n"), (None, text + "\nnew"),
            (6, "same\nlines\nhere"), (6, "same\nlines\nhere")]
    kept = line_runs.drop_repeated_lines(documents(rows))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, "x\n" + text), (3, None), (4, ""), (5, "\n\n\n"), (None, "new"),
         (6, "same\nlines\nhere"), (6, "same\nlines\nhere")], key=str)
    assert line_runs.drop_repeated_lines(documents([])).count() == 0


def test_long_paragraphs_count_as_runs(spark, documents):
    long, half, other = (" ".join(prose(seed, n)) for seed, n in ((1, 50), (2, 25), (3, 25)))
    unspaced = "".join(chr(0x4e00 + 7 * i) for i in range(100))
    rows = [(1, f"a\n{long}\nb"), (2, f"c\n{long}\nd"), (3, long), (4, f"{half}\n{other}\ne"), (5, f"f\n\n{half}\n{other}"),
            (6, half), (7, "a"), (8, unspaced), (9, f"g\n{unspaced}"), (10, f"{long}\n{half}\n{other}\nh")]
    kept = {r.doc_id: r.text for r in line_runs.drop_repeated_lines(documents(rows)).collect()}
    expected = dict(rows) | {2: "c\nd", 5: "f\n", 9: "g", 10: "h"}
    del expected[3]
    assert kept == expected
