"""Quality ranking: measures against plain Python, held-out accuracy, odd input."""

import math
import re
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightops.llm.ranking import CUT, MEASURES, preference_pairs, quality_ranking, text_measures, train
from tests.llm.conftest import prose


def plain_measures(text):
    words = re.findall(r"[^ \t\n\v\f\r]+", text)
    body = "".join(words).encode()
    n, size = max(len(words), 1), max(len(body), 1)
    share = lambda kind: sum(chr(b) in kind for b in body) / size
    symbols = "\"#$%&'()*+-/<=>@[\\]^_`{}~"
    return [share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), share("0123456789"), share(".,;:?"), share("!"), share("|"),
            share(symbols), text.count("\n") / size, sum(b > 127 for b in body) / size, math.log1p(len(words)),
            math.log(max(size / n, 1)), sum(len(w.encode()) == 1 for w in words) / n, len({*words}) / n,
            sum(a == b for a, b in zip(words, words[1:])) / n,
            sum(w[-1] in symbols + "!|" for w in words) / n]


def test_measures():
    texts = ["Plain words, twice twice.\nNext line", "", None, "!! | A 1 é", "wörter # wörter", " \n ", "x" * 3_000_000,
             "Plain", "Plain"]
    found = text_measures(pa.array(texts))
    assert found.shape == (len(texts), len(MEASURES))
    assert np.allclose(found, [plain_measures(t or "") for t in texts])
    assert text_measures(pa.array([], pa.string())).shape == (0, len(MEASURES))


def labelled(n, seed=0):
    """Invented texts: good ones are prose, bad ones shout, stutter or hold symbols."""
    pick, rows, labels = random.Random(seed), [], []
    for i in range(n):
        words, good = prose(i, pick.randrange(20, 80)), pick.random() < 0.7
        if not good:
            kind = pick.randrange(3)
            words = ([w.upper() + "!!" for w in words] if kind == 0 else [words[0]] * len(words) if kind == 1
                     else [w + pick.choice("#$%") for w in words])
        rows.append((i, " ".join(words)))
        labels.append((i, int(good)))
    return rows, labels


def test_ranks_held_out_documents(spark, documents, tmp_dir):
    rows, labels = labelled(400)
    odd = [(400, None), (401, ""), (402, "word " * 300_000), (3, rows[3][1])]
    documents(rows + odd).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame(labels + [(None, 1), (5, None), (999, 0)], "doc_id long, quality int").write.parquet(
        f"{tmp_dir}/labels.parquet")
    result = quality_ranking(spark, tmp_dir).collect()
    assert len(result) == len(rows) + len(odd)
    truth, tested = dict(labels), 0
    for doc_id, held_out, score, predicted in result:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= CUT)
        if held_out and doc_id in truth:
            tested += 1
            assert predicted == truth[doc_id]
    assert tested > 50
    assert {r.score for r in result if r.doc_id in (400, 401)} == {min(r.score for r in result if r.doc_id == 401)}


def test_pairs_meet_each_rival_in_turn(spark):
    rows = spark.createDataFrame([(i, i < 3, [float(i)]) for i in range(8)],
                                 "doc_id long, good boolean, x array<double>")
    pairs = preference_pairs(rows, 2).collect()
    assert len(pairs) == 16
    assert all((r.label == 1) == (r.difference[0] < 0) for r in pairs)
    # With fewer rivals than asked for, none is met twice.
    assert preference_pairs(rows, 99).count() == 2 * 3 * 5


def test_learns_from_every_label(spark):
    # The few bad documents, invented like the good ones, come last in the order of training.
    ids = spark.range(20_400).withColumnRenamed("id", "doc_id")
    last = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(200).collect()]
    bad = F.col("doc_id").isin(last)
    docs = ids.withColumn("text", F.when(bad, "BUY !! NOW !!").otherwise("some plain words"))
    ranking = train(docs, ids.withColumn("quality", F.when(bad, 0).otherwise(1)))
    low, high = ranking.scores(pa.array(["BUY !! NOW !!", "some plain words"]))
    assert low < CUT <= high


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, 0)], [(7, 0), (None, 1)]])
def test_without_both_kinds_all_score_the_cut(spark, documents, labels):
    docs = documents([(1, "some text"), (2, "more text"), (None, "x")]).withColumn("score", F.lit("clash"))
    ranking = train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    out = ranking.score(docs).select("row.score", "score").collect()
    assert [r[0] for r in out] == ["clash"] * 3 and all(math.isclose(r[1], CUT) and r[1] >= CUT for r in out)
