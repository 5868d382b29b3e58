"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint bit is the majority vote of the hashes of a text's word shingles.
Two fingerprints that differ in at most ``t`` of 64 bits are split into ``t + 1``
segments on a ring.  By the pigeonring principle some segment starts a chain in
which the first 1, 2, 3, ... segments together differ by at most 0, 1, 2, ...
bits.  Fingerprints therefore meet in a bucket keyed by the start segment and
its neighbour with at most one bit changed, longer chains prune the pairs left,
and only then are all 64 bits compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from flightops.llm.components import connected_components
from flightops.llm.rows import document_key
from flightops.llm.words import mix
from flightops.session import checkpoint_dir
from flightops.sources.tables import table_path

SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_COLUMN = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text as an unsigned 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], SEED) for s, e in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())],
                      dtype="<u8")
    # Votes per bit from how often each byte value occurs in each byte place.
    places = hashes.view(np.uint8).reshape(-1, 8) + _COLUMN
    votes = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(votes.ravel() * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, fp)`` of every row, the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)],
                             dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["id", "fp"])

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(run, f"id {kind}, fp long")


def ring(max_bits: int) -> list[tuple[int, int]]:
    """``(shift, width)`` of the ``max_bits + 1`` segments of 64 bits."""
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _masks(max_bits: int) -> np.ndarray:
    """For each start segment, the bits of its chains of length 1, 2, ..., all."""
    segments = [((1 << w) - 1) << s for s, w in ring(max_bits)]
    n = len(segments)
    return np.array([[sum(segments[(i + j) % n] for j in range(k + 1)) for k in range(n)]
                     for i in range(n)], dtype=np.uint64)


def bucket_keys(fps: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(start segment, keys)``: the chain of two segments, unchanged and with
    each single bit of the second one changed."""
    segments = ring(max_bits)
    masks = _masks(max_bits)
    for i in range(len(segments)):
        shift, width = segments[(i + 1) % len(segments)]
        chain = fps & masks[i, min(1, max_bits)]
        salt = np.uint64(i) * np.uint64(0x9E3779B97F4A7C15)
        yield i, mix(chain + salt)
        for bit in range(width if max_bits else 0):
            yield i, mix((chain ^ np.uint64(1 << (shift + bit))) + salt)


def spanning_links(fps: np.ndarray, start: int, max_bits: int,
                   masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of one bucket as far as chains from
    ``start`` allow, one fewer than fingerprints in each joined set.  Every
    fingerprint is compared only with those that nothing has reached yet."""
    left, sources, targets = np.unique(fps), [], []
    while len(left) > 1:
        frontier, left = [left[:1]], left[1:]
        while frontier and len(left):
            for fp in frontier.pop():
                near = np.arange(len(left))
                differing = left ^ fp
                for length, mask in enumerate(masks[start]):
                    near = near[np.bitwise_count(differing[near] & mask) <= length]
                if len(near):
                    sources.append(np.full(len(near), fp))
                    targets.append(left[near])
                    frontier.append(left[near])
                    left = np.delete(left, near)
    empty = [np.zeros(0, np.uint64)]
    return np.concatenate(sources or empty), np.concatenate(targets or empty)


def links(fps: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)`` links between distinct fingerprints ``fps(fp)`` that connect
    all pairs differing in at most ``max_bits`` bits, without listing them all."""
    masks = _masks(max_bits)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i, keys in bucket_keys(values, max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), i, np.int8)), pa.array(keys.view(np.int64)),
                     batch.column(0)], names=["start", "bucket", "fp"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted by bucket; the last bucket of a batch may go on in
        # the next.  A bucket holds distinct fingerprints that agree in two
        # segments, so its size does not follow the number of copies.
        kept: list[np.ndarray] = [np.zeros((3, 0), np.int64)]

        def finish(rows: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(rows[1])) + 1
            edges = np.concatenate([[0], cuts, [rows.shape[1]]])
            out = [spanning_links(rows[2, a:b].view(np.uint64), int(rows[0, a]), max_bits, masks)
                   for a, b in zip(edges, edges[1:]) if b - a > 1]
            columns = [np.concatenate([o[i] for o in out] or [np.zeros(0, np.uint64)])
                       for i in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns],
                                              names=["a", "b"])

        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64)
                             for c in batch.columns])
            if not rows.shape[1]:
                continue
            cut = int(np.searchsorted(rows[1], rows[1, -1]))
            if cut or (kept[-1].shape[1] and kept[-1][1, -1] != rows[1, -1]):
                yield finish(np.concatenate([*kept, rows[:, :cut]], axis=1))
                kept = []
            kept.append(rows[:, cut:])
        yield finish(np.concatenate(kept, axis=1))

    return (fps.mapInArrow(keyed, "start byte, bucket long, fp long")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(joined, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    Texts are compared in lower case (A-Z only) on shingles of ``shingle``
    words.  Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id reachable over links.  A null or
    blank text has fingerprint zero and is linked like any other; null ids never
    name a component unless all ids in it are null.  Repeated rows each get a
    result; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("id").alias("low"))
    found = connected_components(links(distinct.select("fp"), max_bits))
    rooted = (distinct.join(found.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("root", F.coalesce("root", "fp")))
    named = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    by_fp = rooted.join(named, "root").select("fp", "component_id")
    return marked.join(by_fp, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: the one with
    the smallest ``doc_id`` (null last, then by a hash of the text).  Identical
    repeated rows count as one document."""
    checkpoint_dir(docs.sparkSession)
    keyed = docs.select(F.struct("*").alias("row"), document_key().alias("key"), "text")
    groups = near_duplicates(keyed, shingle, max_bits, "key")
    stay = groups.select(F.col("component_id").alias("key")).distinct()
    return keyed.join(stay, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_groups(spark: SparkSession, path: str, shingle: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table under ``path``."""
    return near_duplicates(spark.read.parquet(table_path(path, "documents")), shingle, max_bits)
