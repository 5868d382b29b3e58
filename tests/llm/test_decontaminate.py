"""Benchmark windows found by the automaton against a plain search."""

from __future__ import annotations

import hashlib
import pickle
import random

import pytest

from flightops.llm import decontaminate as d


def plain_hits(words, items, window=13):
    hit, names = set(), set()
    for name, text in items:
        item = d.normalised_words(text)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == item[i:i + size]:
                    hit.update(range(j, j + size))
                    names.add(str(name))
    return hit, names


@pytest.mark.parametrize("seed", range(8))
def test_automaton_matches_plain_search(seed):
    pick = random.Random(seed)
    text = lambda n: " ".join(pick.choice("abc") for _ in range(n))
    items = [(i, text(pick.choice([0, 1, 2, 5, 6, 9, 14, 30]) if i else 7)) for i in range(6)]
    automaton = d.ItemAutomaton([(str(i), d.normalised_words(t)) for i, t in items], 6)
    for _ in range(40):
        words = d.normalised_words(text(40) + pick.choice(["", " z "]) + text(20))
        spans, names = automaton.scan(words)
        assert ({p for s, e in spans for p in range(s, e)}, names) == plain_hits(words, items, 6)


def test_report_and_removal(spark, documents):
    passage = " ".join(f"q{i}" for i in range(20))
    items = spark.createDataFrame([(1, passage), (10, "Short, item!"), (2, passage), (None, "x y z"),
                                   (3, None), (4, "")], "item_id long, text string")
    rows = [(0, f"Before. {passage.upper()}, after it"), (1, "a " * 400 + passage[:44]),
            (2, "its SHORT item"), (3, None), (4, ""), (5, "x-y-z"), (5, "x-y-z"), (6, "clean text")]
    docs = documents(rows)
    for block in (3, 1000):
        found = {r.row.doc_id: r for r in d.find_items(docs, items, block_words=block).collect()}
        assert [s.asDict() for s in found[0]["spans"]] == [{"start": 1, "end": 21}]
        assert found[0]["items"] == ["1", "2"] and found[2]["items"] == ["10"]
        assert found[5]["items"] == [] and len(found[5]["spans"]) == 1
        assert found[3]["n_words"] == 0 and not found[3]["spans"]
    assert sorted(r.doc_id for r in d.drop_contaminated(docs, items).collect()) == [1, 3, 4, 6]
    cleaned = {r.doc_id: r.text for r in d.remove_spans(docs, items, min_words=3).collect()}
    assert cleaned == {0: "Before. after it", 1: rows[1][1], 2: "its SHORT item", 3: None, 4: "",
                       5: "", 6: "clean text"}
    assert d.drop_contaminated(docs, items.limit(0)).count() == 8
    assert d.drop_contaminated(documents([]), items).count() == 0


def test_large_benchmarks_are_split_into_bounded_automata(spark, documents):
    items = spark.createDataFrame([(i, " ".join(f"i{i}w{j}" for j in range(20))) for i in range(300)],
                                  "item_id long, text string")
    built = [pickle.loads(a) for a in d.automata(items, block_words=600)]
    assert len(built) > 5 and sum(len(a.ids) for a in built) == 6000
    assert max(len(a.ids) for a in built) < 2000
    rows = [(i, f"so i{i}w3 " + " ".join(f"i{i}w{j}" for j in range(4, 18))) for i in range(0, 300, 7)]
    found = d.find_items(documents(rows), items, block_words=600).collect()
    assert {r.row.doc_id: r["items"] for r in found} == {i: [str(i)] for i, _ in rows}


def test_report_of_a_table(spark, documents, tmp_dir):
    passage = " ".join(f"q{i}" for i in range(20))
    documents([(7, "so " + passage), (8, None)]).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(2, passage), (10, passage)], "item_id long, text string").write.parquet(
        f"{tmp_dir}/benchmark.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in d.contamination_report(spark, tmp_dir).collect()}
    assert rows == {7: (21, 20, 2, hashlib.sha256(b"10,2").hexdigest(), True),
                    8: (0, 0, 0, hashlib.sha256(b"").hexdigest(), False)}
