"""Fill-in-the-middle texts against plain slicing of Python strings."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from flightops.llm.fill_middle import (CodePoints, Markers, cut_texts, fill_in_middle,
                                       fill_in_middle_digests, restored_text)

# Characters of one to four bytes.
CHARACTERS = st.text(st.sampled_from("a <PSM>\n\0é߿ऀ中🙂\U0010ffff"), max_size=40)


def sliced(doc_id, text, seed=1):
    """The same rule on strings: (n, form, prefix length, middle length, output)."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, suffix = "<P>" + text[:a], "<S>" + text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, suffix + prefix + "<M>" + text[a:b]
    return len(text), "psm", a, b - a, prefix + suffix + "<M>" + text[a:b]


@settings(deadline=None)
@given(st.lists(CHARACTERS, max_size=8), st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1))
def test_cuts_fall_between_code_points(texts, first, second):
    draws = [np.full(len(texts), x, dtype=np.int64) for x in (first, second)]
    found = list(cut_texts(pa.array(texts, pa.string()), *draws))
    for text, (n, a, b, parts) in zip(texts, found, strict=True):
        assert n == len(text)
        assert (a, b) == tuple(sorted((first % (n + 1), second % (n + 1))))
        assert [p.decode() for p in parts] == [text[:a], text[a:b], text[b:]]


@settings(deadline=None)
@given(CHARACTERS.filter(bool))
def test_every_code_point_is_found(text):
    points = CodePoints(np.frombuffer(text.encode(), dtype=np.uint8))
    ends = np.cumsum([len(c.encode()) for c in text])
    assert points.end_of(np.arange(1, len(text) + 1)).tolist() == ends.tolist()
    assert points.before(ends).tolist() == list(range(1, len(text) + 1))


def test_matches_plain_slicing_and_restores_every_text(documents):
    rows = [(i, f"Zeile {i} – ünï 中文 🙂\n" * (i % 7)) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "holds <M> itself"), (303, "long é " * 300_000),
             (304, "<"), (305, "<S<P"), (None, "no id"), (7, "another text of id 7"), (5, rows[5][1])]
    # Extra columns keep their values, also those named like a result.
    out = fill_in_middle(documents(rows).withColumn("form", F.lit("kept")).withColumn("n", F.lit(-1)))
    got = out.select("row.doc_id", "row.text", "row.form", "n", out["form"], "prefix_chars", "middle_chars",
                     "output", restored_text(out["output"], out["form"])).collect()
    assert len(got) == len(rows)
    for doc_id, text, kept, *result, restored in got:
        assert tuple(result) == sliced(doc_id, text)
        assert restored == (text or "") and kept == "kept"
    assert {r[4] for r in got} == {"plain", "psm", "spm"}


def test_shares_and_markers_are_parameters(documents):
    marks = Markers("[pre]", "[suf]", "[mid]")
    docs = documents([(i, "some <P> text") for i in range(50)])
    out = fill_in_middle(docs, 7, marks, plain_percent=0, suffix_first_percent=100)
    rows = out.select("form", "output", restored_text(out["output"], out["form"], marks)).collect()
    assert all(f == "spm" and o.startswith("[suf]") and r == "some <P> text" for f, o, r in rows)
    for wrong in (Markers("<P>", "<P>", "<M>"), Markers("<P>", "S", "<M>"), Markers("<P<", "<S>", "<M>"),
                  Markers("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            wrong.pattern()


def test_digest_report(spark, documents, tmp_dir):
    rows = [(i, "Wörter und mehr " * (i % 4)) for i in range(40)] + [(40, None)]
    documents(rows).write.parquet(f"{tmp_dir}/documents.parquet")
    report = {r.doc_id: r for r in fill_in_middle_digests(spark, tmp_dir).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for doc_id, text in rows:
        n, form, a, m, output = sliced(doc_id, text)
        assert report[doc_id] == (doc_id, n, form, a, m, sha(output), sha(text or ""))
    documents([]).write.parquet(f"{tmp_dir}/none/documents.parquet")
    assert fill_in_middle_digests(spark, f"{tmp_dir}/none").count() == 0
