"""Text measures against plain Python, and the verdict on invented corpora."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from flightops.llm import quality
from tests.llm.conftest import prose


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_measures_match_plain_python(spark, documents):
    pick = random.Random(2)
    rows = [(i, "".join(pick.choice("ab") + pick.choice([" ", " ", "\n", "\t ", "#", "é "])
                        for _ in range(pick.randrange(120)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, " \n "), (103, "x " * 3000), (104, " ".join(prose(1, 9)))]
    got = {r.row.doc_id: tuple(r)[2:] for r in quality.measures(documents(rows)).collect()}
    assert got == {i: plain_measures(t) for i, t in rows}


def test_documents_unlike_trusted_ones_go(spark, documents):
    good = [(i, " ".join(prose(i, 80, 12))) for i in range(100)]
    bad = [(i, " ".join(f"x{w}" for w in prose(i, 80, 12))) for i in range(100, 130)]
    docs = documents(good + bad + [(200, None), (None, good[0][1]), (1, good[1][1])])
    trusted = spark.createDataFrame([(i,) for i in range(0, 50)] + [(None,), (3,)], "doc_id long")
    rows = quality.judged(docs, trusted).collect()
    assert len(rows) == 133
    for r in rows:
        assert r.kept == (r.doc_id is None or r.doc_id < 100), r
    assert quality.judged(documents([]), trusted).count() == 0


def test_scores_match_plain_counts(spark, documents):
    """The mean log likelihood ratio from counts in plain Python; only the bucket of each
    word and pair is looked up."""
    rows = [(i, " ".join(prose(i, 3 + i % 30, 40))) for i in range(60)] + [(60, None), (61, "lone")]
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 4)], "doc_id long")
    docs = documents(rows)
    buckets = {r.doc_id: r.b for r in docs.select("doc_id", quality._buckets(quality.text_words()).alias("b")).collect()}
    for i, text in rows:
        words = (text or "").split()
        assert len(buckets[i]) == max(2 * len(words) - 1, 0)
    raw, good = (Counter(b for i, bs in buckets.items() if i in ids for b in bs)
                 for ids in (buckets, set(range(0, 60, 4))))
    n_raw, n_good = sum(raw.values()), sum(good.values())
    size = quality.BUCKETS
    ratio = {b: math.log((good[b] + size * raw[b] / n_raw) / (n_good + size) / (raw[b] / n_raw)) for b in raw}
    for r in quality.judged(docs, trusted).collect():
        expected = [ratio[b] for b in buckets[r.doc_id]]
        assert r.score == (pytest.approx(sum(expected) / len(expected), abs=1e-6) if expected else None)
    # With a bound, the other trusted documents count as ordinary.
    assert quality.bucket_ratios(docs, trusted, 0).where("ratio <> 0").count() == 0
