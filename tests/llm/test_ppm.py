"""Partial matching against a plain trie, and the word model against counts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flightops.llm import ppm
from tests.llm.conftest import prose


def plain_scores(rows, order):
    """``{id: log10 probability}`` by walking contexts byte by byte."""
    lines = {i: [0xFE] * order + list((t or "").encode().lower()) + [0xFF] for i, t, _ in rows}
    follow = defaultdict(Counter)
    for i, _, held in rows:
        for k in range(order, len(lines[i])) if not held else ():
            for size in range(order + 1):
                follow[tuple(lines[i][k - size:k])][lines[i][k]] += 1

    def chance(context, byte):
        p, excluded = 1.0, set()
        for size in range(order, -1, -1):
            seen = {b: n for b, n in follow[context[order - size:]].items() if b not in excluded}
            if seen:
                whole = 2 * sum(seen.values())
                if byte in seen:
                    return p * (2 * seen[byte] - 1) / whole
                p *= len(seen) / whole
                excluded |= seen.keys()
        return p / (256 - len(excluded))
    return {i: sum(math.log10(chance(tuple(x[k - order:k]), x[k])) for k in range(order, len(x)))
            for i, x in lines.items()}


@pytest.mark.parametrize("block", [300, 8 << 20])
def test_scores_match_plain_models(spark, documents, block):
    pick = random.Random(4)
    rows = [(i, "".join(pick.choice("abAé \n") for _ in range(pick.randrange(60))), i % 4 == 1) for i in range(50)]
    rows += [(60, None, False), (61, "", True), (62, "new Ж bytes", True)]
    docs = documents([r[:2] for r in rows])
    got = {r.doc_id: r for r in ppm.score_texts(docs, (F.col("doc_id") % 4 == 1) | (F.col("doc_id") == 62),
                                                block_bytes=block).collect()}
    want = plain_scores(rows, ppm.ORDER)
    words = {i: [*(t or "").encode().lower().split(), None] for i, t, _ in rows}
    count = Counter(w for i, _, held in rows if not held for w in words[i])
    n = sum(count.values())
    for i, _, held in rows:
        r = got[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held, len(words[i]), n)
        assert r.n_known == sum(w in count for w in words[i])
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + len(count) + 1)) for w in words[i]))
        assert r.score == pytest.approx(want[i], rel=1e-5)


def test_held_out_prose_beats_noise(spark, documents):
    rows = [(i, " ".join(prose(i, 60))) for i in range(80)]
    rows += [(100, "".join(random.Random(1).sample(rows[1][1], len(rows[1][1]))))]
    scores = {r.doc_id: r.score for r in ppm.score_texts(documents(rows), F.col("doc_id").isin(1, 100)).collect()}
    assert scores[100] < 1.5 * scores[1] < 0
    assert ppm.score_texts(documents([]), F.lit(False)).count() == 0
