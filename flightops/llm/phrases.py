"""Removing passages that recur anywhere in a corpus, with phrase automata.

1. Documents are dealt into blocks of a few megabytes.  Every word window has an
   anchor: of the runs of half its length, the one with the smallest hash.  Copies of
   a window have copies of its anchor, and neighbouring windows mostly share theirs, so
   a block sends few hashes to find the anchors that occur twice.
2. Windows around such anchors may recur.  Each block sends 128 bits for each of them,
   and those that occur twice are confirmed.
3. Confirmed windows that follow each other form a recurring passage.  Each block covers
   its passages with as few whole windows as possible and compiles their texts into an
   Aho-Corasick automaton: one shard per block.
4. All documents of the block stream through its automaton, which locates every
   occurrence; the words of all occurrences go.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from flightops.llm.words import hash_windows, hash_words, mix, pieces, split_words
from flightops.sources.tables import table_path

WINDOW = 35
BLOCK_BYTES = 4 << 20


# Tells the second half of a window's 128 bits from the first.
SECOND_MULTIPLIER = 0xA24BAED4963EE407


class Windows(NamedTuple):
    """Word windows of a run of texts; the words of text ``i`` are numbers
    ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    words: np.ndarray  # hash of every word
    whole: np.ndarray  # whether the window from each word on ends in the same text
    anchor: np.ndarray  # hash of each window's anchor
    anchors: np.ndarray  # hash of every place that is an anchor of some window


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = best(values[:-step], values[step:])
        have += step
    return values


def windows(texts: pa.ChunkedArray, size: int, bits: int = 64) -> Iterator[Windows]:
    """Windows of ``size`` words, with anchors hashed to ``bits`` bits."""
    part = (size + 1) // 2
    reach = size - part
    for chunk in texts.chunks:
        for _, data, offsets in pieces(chunk):
            found = split_words(data, offsets)
            words, first = hash_words(found), found.first
            n = len(words) - size + 1
            if n <= 0:
                none = np.zeros(0, np.uint64)
                yield Windows(first, words, np.zeros(0, bool), none, none)
                continue
            end = np.repeat(first[1:], np.diff(first))[:n]
            whole = np.arange(size, size + n) <= end
            runs = hash_windows(words, part) >> np.uint64(64 - bits)
            anchor = np.where(whole, _sliding(np.minimum, runs, reach + 1), np.uint64(0))
            # A place is an anchor if a window around it has nothing smaller.
            edge = np.zeros(reach, np.uint64)
            most = _sliding(np.maximum, np.concatenate([edge, anchor, edge]), reach + 1)
            yield Windows(first, words, whole, anchor, runs[most == runs])


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows of ``keys`` in order, which of them each row is, and their counts."""
    order = np.argsort(keys[:, 0])
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:, 0] != ordered[:-1, 0]
    if (ordered[1:][~new[1:]] != ordered[:-1][~new[1:]]).any():
        # Rare: the first column alone does not tell all rows apart.
        order = np.lexsort(keys.T[::-1])
        ordered = keys[order]
        new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(new) - 1
    return ordered[new], places, np.bincount(places, minlength=int(new.sum()))


def anchor_keys(block: list[Windows]) -> np.ndarray:
    return np.concatenate([*(w.anchors for w in block), np.zeros(0, np.uint64)])[:, None]


def candidates(block: list[Windows], elsewhere: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Windows whose anchor occurs twice: their places in every run of texts, and a
    row of 128 bits for each.  ``elsewhere`` tells it of the block's distinct anchors."""
    anchors, _, counts = distinct(anchor_keys(block))
    twice = anchors[(counts > 1) | elsewhere, 0]
    places, keys = [], [np.zeros((0, 2), np.uint64)]
    for w in block:
        at = np.flatnonzero(w.whole & (np.searchsorted(twice, w.anchor, side="right")
                                       > np.searchsorted(twice, w.anchor)))
        places.append(at)
        if len(at):
            keys.append(np.stack([hash_windows(w.words, size)[at],
                                  hash_windows(mix(w.words), size, SECOND_MULTIPLIER)[at]], axis=1))
    return places, np.concatenate(keys)


def recurring(block: list[Windows], anchors: np.ndarray, confirmed: np.ndarray, size: int) -> list[np.ndarray]:
    """For every text, whether the window from each word on recurs.  ``anchors`` and
    ``confirmed`` tell which of the block's distinct keys occur in other blocks."""
    places, keys = candidates(block, anchors, size)
    _, which, counts = distinct(keys)
    twice = np.split(((counts > 1) | confirmed)[which], np.cumsum([len(p) for p in places])[:-1])
    texts = []
    for w, at, yes in zip(block, places, twice):
        recurs = np.zeros(len(w.words), bool)
        recurs[at[yes]] = True
        texts += np.split(recurs, w.first[1:-1])
    return texts


def covering(recurs: np.ndarray, size: int) -> list[int]:
    """Few recurring windows that cover the words of all of them."""
    chosen: list[int] = []
    starts = np.flatnonzero(recurs)
    place = 0
    while place < len(starts):
        chosen.append(int(starts[place]))
        # The last window that leaves no word uncovered, else the next one.
        place = max(place + 1, int(np.searchsorted(starts, starts[place] + size, side="right")) - 1)
    return chosen


def without_passages(texts: pa.ChunkedArray, flags: list[np.ndarray], size: int) -> Iterator[tuple[int, int, str]]:
    """``(words, removed words, kept text)`` of every text of a block, given the
    ``flags`` of windows that recur."""
    # One character per byte, and a blank on both sides of every word.
    lines = [b" ".join([b"", *(t.as_py() or "").encode().split(), b""]) for t in texts]
    blanks = [np.flatnonzero(np.frombuffer(line, np.uint8) == 32) for line in lines]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for line, blank, recurs in zip(lines, blanks, flags):
        for start in covering(recurs, size):
            automaton.add_word(line[blank[start]:blank[start + size] + 1].decode("latin-1"))
    if len(automaton):
        automaton.make_automaton()
    for line, blank in zip(lines, blanks):
        n = max(0, len(blank) - 1)
        edge = np.zeros(n + 1, np.int64)
        if len(automaton) and n >= size:
            ends = np.searchsorted(blank, [end for end, _ in automaton.iter(line.decode("latin-1"))])
            np.add.at(edge, ends - size, 1)
            np.add.at(edge, ends, -1)
        gone = np.cumsum(edge)[:n] > 0
        words = line.split()
        kept = [words[i] for i in np.flatnonzero(~gone)] if gone.any() else words
        yield n, n - len(kept), b" ".join(kept).decode()


def remove_repeats(docs: DataFrame, size: int = WINDOW, block_bytes: int = BLOCK_BYTES,
                   anchor_bits: int = 64) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` for every row of ``docs``; ``text``
    holds the words left, joined by blanks.

    A word goes if it lies in a window of ``size`` words whose word sequence also
    starts elsewhere, in the same document or another.  All copies go, as judged
    on the input.  A null text has no words, and repeated rows count as copies.
    Fewer ``anchor_bits`` mean more candidates to confirm, never another result.
    """
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    blocks = total // block_bytes + 1
    # Ranges of keys: as many as blocks, so both stay small at any corpus size.
    width = (1 << 64) // blocks + 1

    def sent(block: int, keys: np.ndarray, bits: int) -> list[tuple[int, int, bytes]]:
        """A row for every range that holds some of the sorted ``keys``."""
        inner = np.array([(i * width) >> (64 - bits) for i in range(1, blocks)], dtype=np.uint64)
        parts = np.split(keys, np.searchsorted(keys[:, 0], inner))
        return [(i, block, part.tobytes()) for i, part in enumerate(parts) if len(part)]

    def as_table(rows: list[tuple[int, int, bytes]]) -> pa.Table:
        ranges, to, keys = zip(*rows) if rows else ((), (), ())
        return pa.table({"range": pa.array(ranges, pa.int64()), "block": pa.array(to, pa.int64()),
                         "keys": pa.array(keys, pa.binary())})

    def flags(column: pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), bool)

    def anchors(key, table):
        found, _, _ = distinct(anchor_keys(list(windows(table["text"], size, anchor_bits))))
        return as_table(sent(key[0].as_py(), found, anchor_bits))

    def answers(columns: int):
        """For each key that a block sent, whether another block sent it too."""
        def answer(key, table):
            if key[0].as_py() < 0:
                return table
            parts = [np.frombuffer(k.as_buffer(), np.uint64).reshape(-1, columns) for k in table["keys"]]
            _, which, counts = distinct(np.concatenate(parts))
            shared = np.split(counts[which] > 1, np.cumsum([len(p) for p in parts])[:-1])
            return table.set_column(2, "keys", pa.array([s.tobytes() for s in shared], pa.binary()))
        return answer

    def confirm(key, left, right):
        block, known = key[0].as_py(), flags(right.sort_by("range")["keys"])
        _, keys = candidates(list(windows(left["text"], size, anchor_bits)), known, size)
        # The answers on anchors travel on to the block itself, under a range of its own.
        return as_table([(-1 - block, block, known.tobytes()), *sent(block, distinct(keys)[0], 64)])

    def clean(key, left, right):
        told = right.sort_by("range")["keys"]
        found = recurring(list(windows(left["text"], size, anchor_bits)), flags(told[:1]), flags(told[1:]), size)
        n, removed, text = zip(*without_passages(left["text"], found, size))
        return pa.table({"doc_id": left["doc_id"], "n_words": pa.array(n, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "text": pa.array(text, pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    row = "range long, block long, keys binary"
    dealt = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")).repartition("block")
    known = dealt.groupBy("block").applyInArrow(anchors, row).groupBy("range").applyInArrow(answers(1), row)
    confirmed = (dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(confirm, row)
                 .groupBy("range").applyInArrow(answers(2), row))
    return dealt.groupBy("block").cogroup(confirmed.groupBy("block")).applyInArrow(
        clean, f"doc_id {kind}, n_words long, n_removed long, text string")


def repeat_report(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)`` for the ``documents`` table."""
    cleaned = remove_repeats(spark.read.parquet(table_path(path, "documents")))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
