"""Scoring texts with prediction by partial matching over bytes.

The model is a trie of the bytes seen after every context of up to ``ORDER``
bytes.  A byte is predicted in the longest context known; if it never followed
there, the model escapes to the next shorter context, where all bytes of the
longer one are excluded.  Every byte that a context still offers gives half an
occurrence to the escape.

The trie grows with the corpus and is never in one place.  Documents are dealt
into blocks; each block asks for the byte strings and words it holds, and the
owners of trie branches and word ranges answer with probabilities and counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flightops.llm.words import LOWER, hash_words, mix, pieces, split_words
from flightops.session import checkpoint_dir
from flightops.sources.tables import table_path

ORDER = 5
BLOCK_BYTES = 8 << 20
# Two byte values that UTF-8 never uses: before a text begins, and its end.
BEFORE, END = 0xFE, 0xFF


def context_codes(texts: pa.ChunkedArray, order: int = ORDER) -> Iterator[np.ndarray]:
    """For every text, one number per byte and for its end: the ``order`` bytes
    before it, then the byte itself in the lowest place."""
    for chunk in texts.chunks:
        for _, data, offsets in pieces(chunk):
            for start, end in zip(offsets, offsets[1:]):
                line = np.full(end - start + order + 1, BEFORE, np.uint64)
                line[order:-1] = LOWER[data[start:end]]
                line[-1] = END
                codes = np.zeros(end - start + 1, np.uint64)
                for i in range(order + 1):
                    codes = codes << np.uint64(8) | line[i:i + len(codes)]
                yield codes


def word_codes(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Hashes of the lower-case words of every text."""
    for chunk in texts.chunks:
        for _, data, offsets in pieces(chunk):
            words = split_words(data, offsets)
            hashes = hash_words(words, LOWER)
            yield from (hashes[a:b] for a, b in zip(words.first, words.first[1:]))


def counted(lists: list[np.ndarray], learns: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of all lists, and how often the lists to learn from hold each."""
    none = [np.zeros(0, np.uint64)]
    everything = np.unique(np.concatenate(lists + none))
    known, n = np.unique(np.concatenate([x for x, use in zip(lists, learns) if use] + none), return_counts=True)
    counts = np.zeros(len(everything), np.int64)
    counts[np.searchsorted(everything, known)] = n
    return everything, counts


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``values`` in the sorted ``table``, and whether they are there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    places = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return places, table[places] == values


def log_probabilities(codes: np.ndarray, counts: np.ndarray, pairs: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Natural log probability of each context code.

    ``counts`` tells how often each distinct code was learned; ``codes`` must hold
    all that share their last two context bytes.  ``pairs`` counts, for the whole
    corpus, every byte (column) after every byte (row).
    """
    symbol = np.uint64(255)
    result = np.zeros(len(codes))
    open_ = np.arange(len(codes))
    learned, n_learned = codes[counts > 0], counts[counts > 0]
    # Bytes and occurrences that the longer context of each open code excludes.
    gone_kinds, gone_total = np.zeros(len(codes)), np.zeros(len(codes))

    def level(k: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct learned strings of ``k`` context bytes and a byte, with counts."""
        if k < 2:
            dense = pairs.ravel() if k else pairs.sum(axis=0)
            return np.flatnonzero(dense).astype(np.uint64), dense[dense > 0]
        strings, places = np.unique(learned & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
        return strings, np.bincount(places, n_learned, len(strings))

    strings, n = level(order)
    for k in range(order, -1, -1):
        contexts, first = np.unique(strings >> np.uint64(8), return_index=True)
        shorter = level(k - 1) if k else None
        totals = np.add.reduceat(n, first) if len(first) else n
        kinds = np.diff(np.append(first, len(strings)))
        asked = codes[open_] & np.uint64((1 << 8 * (k + 1)) - 1)
        place, seen = _find(contexts, asked >> np.uint64(8))
        at, hit = _find(strings, asked)
        total = np.where(seen, totals[place] if len(totals) else 0, 0) - gone_total
        left = np.where(seen, kinds[place] if len(kinds) else 0, 0) - gone_kinds
        offers = seen & (left > 0)
        weight = np.where(hit, 2 * n[at] - 1 if len(n) else 0, left)
        result[open_[offers]] += np.log(weight[offers] / (2 * total[offers]))
        if k:
            # What these contexts will exclude one level down.
            below, _ = _find(shorter[0], strings & np.uint64((1 << 8 * k) - 1))
            removed = np.add.reduceat(shorter[1][below], first) if len(first) else n
            gone_total = np.where(seen, removed[place] if len(removed) else 0, 0)
            gone_kinds = np.where(seen, kinds[place] if len(kinds) else 0, 0)
            strings, n = shorter
        else:
            gone_kinds = np.full(len(open_), len(strings))
        open_, gone_total, gone_kinds = open_[~hit], gone_total[~hit], gone_kinds[~hit]
    # Bytes never learned share what is left evenly.
    result[open_] -= np.log(256 - gone_kinds)
    return result


def byte_pairs(docs: DataFrame) -> np.ndarray:
    """How often every byte follows every other in the texts to learn from: a
    table of 256 x 256, summed in Spark."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for codes in context_codes(pa.chunked_array([batch["text"]]), 1):
                np.add.at(table, codes.astype(np.int64), 1)
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(table[used])], names=["pair", "n"])

    rows = docs.where("learns").select("text").mapInArrow(count, "pair long, n long")
    table = np.zeros(1 << 16, np.int64)
    for pair, n in rows.groupBy("pair").agg(F.sum("n")).collect():
        table[pair] = n
    return table.reshape(256, 256)


def score_texts(docs: DataFrame, held_out: Column, order: int = ORDER,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Scores for every row of ``docs`` by models of the rows not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    of them learned, ``train_tokens``, ``base_score`` of a smoothed word model and
    ``score``, the log10 probability of the lower-case (A-Z) text and its end by
    partial matching.  A null text counts as empty, a null ``held_out`` as false.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    blocks = total // block_bytes + 1
    # Each owner has trie branches, told apart by two bytes, and a range of words.
    owners = min(2 * blocks, 1 << 16)
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       (~F.coalesce(held_out, F.lit(False))).alias("learns"))
    pairs = spark.sparkContext.broadcast(byte_pairs(rows))

    def owner(codes: np.ndarray, words: bool) -> np.ndarray:
        branch = codes if words else mix(codes >> np.uint64(8) & np.uint64(0xFFFF))
        return (branch % np.uint64(owners)).astype(np.int64)

    def distinct(table: pa.Table) -> Iterator[tuple[bool, list[np.ndarray], np.ndarray, np.ndarray]]:
        learns = table["learns"].to_pylist()
        for words in (False, True):
            lists = list(word_codes(table["text"]) if words else context_codes(table["text"], order))
            yield words, lists, *counted(lists, learns)

    def ask(key, table):
        out = []
        for words, _, codes, counts in distinct(table):
            to = owner(codes, words)
            by_owner = np.argsort(to, kind="stable")
            cuts = np.flatnonzero(np.diff(to[by_owner])) + 1
            for part in np.split(by_owner, cuts) if len(codes) else []:
                out.append((int(to[part[0]]), words, key[0].as_py(), codes[part].tobytes(),
                            counts[part].astype(np.int32).tobytes()))
        return pa.table(dict(zip(["owner", "words", "block", "codes", "counts"],
                                 map(pa.array, zip(*out)))))

    def answer(key, table):
        words = key[1].as_py()
        table = table.sort_by("block")
        codes = [np.frombuffer(c.as_buffer(), np.uint64) for c in table["codes"]]
        counts = np.concatenate([np.frombuffer(c.as_buffer(), np.int32) for c in table["counts"]])
        merged, first, places = np.unique(np.concatenate(codes), return_index=True, return_inverse=True)
        learned = np.bincount(places, counts, len(merged)).astype(np.int64)
        values = learned.astype(float) if words else log_probabilities(merged, learned, pairs.value, order)
        cuts = np.cumsum([len(c) for c in codes])
        # Every learned word is counted by the first block that asks for it.
        new = np.bincount(np.searchsorted(cuts, first[learned > 0], side="right"), minlength=len(codes))
        return pa.table({"owner": table["owner"], "words": table["words"], "block": table["block"],
                         "new": pa.array(new if words else np.zeros(len(codes), np.int64)),
                         "values": pa.array([v.astype(np.float32).tobytes()
                                             for v in np.split(values[places], cuts[:-1])], pa.binary())})

    def finish(key, left, right):
        answers = {(a, w): np.frombuffer(v.as_buffer(), np.float32) for a, w, v in zip(
            right["owner"].to_pylist(), right["words"].to_pylist(), right["values"])}
        sums = {}
        for words, lists, codes, _ in distinct(left):
            to, values = owner(codes, words), np.zeros(len(codes))
            for number in np.unique(to):
                values[to == number] = answers[number, words]
            sums[words] = [values[np.searchsorted(codes, x)] for x in lists]
        new = np.zeros(left.num_rows, np.int64)
        new[:1] = sum(right["new"].to_pylist())
        return pa.table({
            "doc_id": left["doc_id"], "learns": left["learns"],
            "words": pa.array([len(v) for v in sums[True]], pa.int64()),
            "known": pa.array([int((v > 0).sum()) for v in sums[True]], pa.int64()),
            "logs": pa.array([float(np.log10(v + 1).sum()) for v in sums[True]], pa.float64()), "new": new,
            "score": pa.array([float(v.sum() / np.log(10)) for v in sums[False]], pa.float64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition("block")
    answers = (dealt.groupBy("block").applyInArrow(
        ask, "owner long, words boolean, block long, codes binary, counts binary")
        .groupBy("owner", "words").applyInArrow(
        answer, "owner long, words boolean, block long, new long, values binary"))
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        finish, f"doc_id {kind}, learns boolean, words long, known long, logs double, new long, "
                "score double").checkpoint()
    ends, words, new = scored.agg(F.count_if("learns"), F.sum(F.when(F.col("learns"), F.col("words"))),
                                  F.sum("new")).first()
    # The end of a text is a token too, learned once per document.
    tokens, kinds = ends + (words or 0), (new or 0) + (ends > 0)
    count = F.col("words") + 1
    return scored.select(
        "doc_id", (~F.col("learns")).alias("held_out"), count.alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(ends + 1)) - count * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        "score")


def text_scores(spark: SparkSession, path: str) -> DataFrame:
    """Scores of the ``documents`` table; a seventh of it, picked by a checksum of
    the id, is held out."""
    docs = spark.read.parquet(table_path(path, "documents"))
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
