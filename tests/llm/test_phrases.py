"""Recurring passages against a plain search."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from flightops.llm import phrases
from tests.llm.conftest import prose


def plain_kept(rows, size):
    split = [(i, (t or "").encode().split()) for i, t in rows]
    count = Counter(tuple(w[k:k + size]) for _, w in split for k in range(len(w) - size + 1))
    out = []
    for i, w in split:
        gone = {k + j for k in range(len(w) - size + 1) if count[tuple(w[k:k + size])] > 1 for j in range(size)}
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("size, block, bits", [(35, 4 << 20, 64), (35, 3000, 64), (35, 3000, 3), (5, 800, 64),
                                               (2, 4 << 20, 1), (1, 500, 64)])
def test_matches_plain_search(spark, documents, size, block, bits):
    """Few bits make anchors of different words collide; that removes nothing more."""
    pick = random.Random(size)
    shared = [prose(900 + i, 60) for i in range(6)]
    rows = []
    for i in range(60):
        words = prose(i, pick.randrange(150))
        for _ in range(pick.randrange(3)):
            at, start = pick.randrange(len(words) + 1), pick.randrange(20)
            words[at:at] = pick.choice(shared)[start:start + pick.randrange(20, 60)]
        rows.append((i, pick.choice([" ", "\n", " \t"]).join(words)))
    rows += [(100, None), (101, ""), (102, " "), (103, "é ü " * 90), (7, rows[7][1]), (None, rows[3][1]),
             (104, "a b\x00c\x1fd " * 20)]
    got = sorted((tuple(r) for r in phrases.remove_repeats(documents(rows), size, block, bits).collect()), key=str)
    assert got == plain_kept(rows, size)


def test_distinct_keys_differ_in_any_column():
    keys = np.array([[1, 2], [1, 1], [0, 5], [1, 2], [1, 1], [1, 2]], np.uint64)
    rows, places, counts = phrases.distinct(keys)
    assert rows.tolist() == [[0, 5], [1, 1], [1, 2]] and counts.tolist() == [1, 2, 3]
    assert (rows[places] == keys).all()


def test_no_documents(spark, documents):
    assert phrases.remove_repeats(documents([])).count() == 0
