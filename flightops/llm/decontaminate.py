"""Removing benchmark items from training text with a generalised suffix automaton.

The automaton of all normalised items recognises every run of words that occurs
in any of them.  Training words stream through it while it tracks the longest
match that ends at each word; where that match holds a whole window of an item,
the window's words are hit.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from flightops.session import checkpoint_dir
from flightops.sources.tables import table_path

WINDOW = 13
# Words of items that one automaton holds; larger benchmarks take several.
BLOCK_WORDS = 200_000
# Bytes of texts that a task holds while the automata take turns.
RUN_BYTES = 16 << 20

# ASCII letters and digits and all bytes beyond ASCII belong to words.
ITEM_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def normalised_words(text: str | None) -> list[bytes]:
    """Lower-case (A-Z) words of ASCII letters, digits and other characters."""
    return (text or "").encode().translate(_FOLD).split()


class ItemAutomaton:
    """Suffix automaton of many word sequences that reports item windows."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ids = {w: i for i, w in enumerate(dict.fromkeys(w for _, ws in items for w in ws))}
        coded = [(name, [self.ids[w] for w in ws]) for name, ws in items if ws]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self.shortest = min((min(window, len(c)) for _, c in coded), default=0)
        # Items by the state and length at which one of their windows ends.
        self.found: dict[int, dict[int, set[str | None]]] = {}
        for name, codes in coded:
            size = min(window, len(codes))
            for end, state, matched in self.matches(codes):
                if matched >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.found.setdefault(state, {}).setdefault(size, set()).add(name)

    def _state(self, length: int) -> int:
        self.next.append({})
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, code: int) -> int:
        """The state of exactly the string that ``code`` makes after ``state``."""
        target = self.next[state][code]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1)
        self.next[copy] = dict(self.next[target])
        self.link[copy], self.link[target] = self.link[target], copy
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, code)
        new = self._state(self.length[last] + 1)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        self.link[new] = self._split(last, code) if last >= 0 else 0
        return new

    def matches(self, codes: list[int]) -> Iterator[tuple[int, int, int]]:
        """``(place, state, length)`` of the longest match ending at each word."""
        state = matched = 0
        for place, code in enumerate(codes):
            while state and code not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if code in self.next[state]:
                state, matched = self.next[state][code], matched + 1
            yield place, state, matched

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Hit spans ``[start, end)`` of a text, merged and in order, and the
        items whose windows occur in it."""
        if not self.shortest or len(words) < self.shortest:
            return [], set()
        codes = np.array([self.ids.get(w, -1) for w in words])
        # No match crosses a word that is in no item.
        outside = np.concatenate([[-1], np.flatnonzero(codes < 0), [len(codes)]])
        spans: list[tuple[int, int]] = []
        items: set[str | None] = set()
        for gap in np.flatnonzero(np.diff(outside) > self.shortest):
            begin = int(outside[gap]) + 1
            for place, state, matched in self.matches(codes[begin:outside[gap + 1]].tolist()):
                covered = 0
                while state and matched >= self.shortest:
                    for size, names in self.found.get(state, {}).items():
                        if size <= matched:
                            covered = max(covered, size)
                            items |= names
                    state = self.link[state]
                    matched = self.length[state]
                if covered:
                    start, end = begin + place + 1 - covered, begin + place + 1
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, end))
        return spans, items


def automata(items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS,
             id_col: str = "item_id", text_col: str = "text") -> Iterator[bytes]:
    """Pickled automata over blocks of ``items``, each of about ``block_words`` words.
    Tasks build them; the caller gets one after the other."""
    checkpoint_dir(items.sparkSession)
    rows = items.select(F.col(id_col).cast("string").alias("name"), F.col(text_col).cast("string").alias("text"))
    total = rows.agg(F.sum(F.regexp_count("text", F.lit(ITEM_WORD)))).first()[0] or 0
    blocks = total // block_words + 1

    def build(key, table):
        block = sorted(zip(table["name"].to_pylist(), table["text"].to_pylist()), key=str)
        automaton = ItemAutomaton([(name, normalised_words(text)) for name, text in block], window)
        return pa.table({"automaton": pa.array([pickle.dumps(automaton)], pa.binary())})

    built = (rows.withColumn("block", F.pmod(F.xxhash64("name", "text"), F.lit(blocks)))
             .groupBy("block").applyInArrow(build, "automaton binary").checkpoint())
    return (bytes(row.automaton) for row in built.toLocalIterator())


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches joined to tables of about ``RUN_BYTES``."""
    run: list[pa.RecordBatch] = []
    for batch in batches:
        run.append(batch)
        if sum(b.nbytes for b in run) >= RUN_BYTES:
            yield from pa.Table.from_batches(run).combine_chunks().to_batches()
            run = []
    if run:
        yield from pa.Table.from_batches(run).combine_chunks().to_batches()


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``n_words``, the hit word ``spans``
    ``[start, end)`` and the ``items`` found in its ``text``.

    An item window is ``window`` consecutive words, or all words of a shorter
    item; items without words match nothing.  A null text has no words.  Items
    that share an id count once, and a null item id hits words but is not named.
    The rows are read once, without a shuffle; a task holds one automaton at a time.
    """
    spark = docs.sparkSession
    blocks = [spark.sparkContext.broadcast(a) for a in automata(items, window, block_words)] or [
        spark.sparkContext.broadcast(pickle.dumps(ItemAutomaton([], window)))]
    given = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    result = given.select("row", F.lit(0).cast("long").alias("n_words"),
                          F.expr("cast(array() as array<struct<start:long,end:long>>)").alias("spans"),
                          F.expr("cast(array() as array<string>)").alias("items")).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = pickle.loads(blocks[0].value)
        for run in batches if len(blocks) == 1 else _runs(batches):
            counts = [0] * run.num_rows
            spans: list[list[tuple[int, int]]] = [[] for _ in counts]
            names: list[set[str | None]] = [set() for _ in counts]
            for block in blocks:
                if len(blocks) > 1:
                    automaton = None
                    automaton = pickle.loads(block.value)
                for i, text in enumerate(run["text"]):
                    words = normalised_words(text.as_py())
                    hit, found = automaton.scan(words)
                    counts[i] = len(words)
                    spans[i] = _merged(spans[i] + hit) if spans[i] else hit
                    names[i] |= found
            yield pa.RecordBatch.from_arrays(
                [run["row"], pa.array(counts, pa.int64()),
                 pa.array([[{"start": s, "end": e} for s, e in hit] for hit in spans],
                          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array([sorted(found - {None}) for found in names], pa.list_(pa.string()))],
                names=result.names)

    return given.mapInArrow(scan, result)


def hit_words() -> Column:
    """Words inside the hit spans."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(one_in: int = 20) -> Column:
    """Whether at least one in ``one_in`` words of a text is hit."""
    return (hit_words() > 0) & (hit_words() * one_in >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                      one_in: int = 20) -> DataFrame:
    """``docs`` without those in which item windows cover one in ``one_in``
    words or more."""
    return find_items(docs, items, window).where(~is_contaminated(one_in)).select("row.*")


def remove_spans(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                 min_words: int = WINDOW, one_in: int = 20) -> DataFrame:
    """``docs`` in which the ``text`` of contaminated documents has lost every
    hit span of ``min_words`` or more words, with what follows each span up to
    the next word.  All other texts stay as they are."""
    long_spans = F.filter("spans", lambda s: s["end"] - s["start"] >= min_words)
    text = F.when(is_contaminated(one_in), _cut("row.text", long_spans)).otherwise(F.col("row.text"))
    return (find_items(docs, items, window)
            .withColumn("row", F.col("row").withField("text", text)).select("row.*"))


@F.pandas_udf(StringType())
def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([without_spans(t, s) for t, s in zip(texts, spans)], dtype=object)


def without_spans(text: str | None, spans: list[dict] | None) -> str | None:
    """``text`` without the words of ``spans`` and what follows each span."""
    if text is None or spans is None or not len(spans):
        return text
    raw = text.encode()
    inside = np.frombuffer(raw.translate(_FOLD), np.uint8) != 0x20
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])).tolist() + [len(raw)]
    out, place = [], 0
    for span in spans:
        out.append(raw[place:starts[span["start"]]])
        place = starts[span["end"]]
    return b"".join([*out, raw[place:]]).decode()


def contamination_report(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark words found in every document of the extract under ``path``."""
    docs = spark.read.parquet(table_path(path, "documents")).select("doc_id", "text")
    items = spark.read.parquet(table_path(path, "benchmark"))
    return find_items(docs, items).select(
        "row.doc_id", "n_words", hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
