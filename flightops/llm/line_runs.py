"""Deleting repeated runs of lines found by a suffix array over line ids.

Every text is a sequence of line ids; a suffix is what follows from one line on.
Prefix doubling sorts all suffixes by their first 1, 2, 4, ... lines, each round from
the ranks of the round before, and drops those whose prefix occurs only once, until none
is left.  Suffixes of equal rank are one longest-common-prefix interval: a run of lines
that occurs in several places.  Two overlapping ranks tell runs of the lengths between.
A run counts when it has ``min_lines`` lines, or fewer with ``min_words`` words together,
so that a long paragraph counts and a short heading does not.  The earliest place stays.
Places that overlap or follow each other merge into maximal runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StringType, StructType

from flightops.llm.rows import document_key
from flightops.session import checkpoint_dir
from flightops.sources.tables import table_path

MIN_LINES = 3
MIN_WORDS = 50
# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words;
# two of their characters count as a word.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u9fff"
WORD = rf"[^\s{UNSPACED}]++|[{UNSPACED}]{{1,2}}"


def _line_ids(keyed: DataFrame) -> DataFrame:
    """``(key, line, words, a, b)``: the lines of ``keyed(key, text)`` that are not
    blank, numbered in order, with their words and a 128-bit id of their content."""
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    return (keyed.select("key", F.posexplode(lines).alias("line", "content"))
            .select("key", "line", F.regexp_count("content", F.lit(WORD)).alias("words"),
                    F.xxhash64("content").alias("a"),
                    F.xxhash64(F.lit(1), "content").alias("b")))


def _compared(batches: Iterator[pa.RecordBatch], before: bool = False,
              after: bool = False) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Every filled batch with its ``(a, b)`` pairs, and for each row whether it equals the
    one before it; a last flag tells that of the row behind the batch.  ``before`` and
    ``after`` are the flags at both ends.  Only two batches are held at a time."""
    held = None
    for batch in (b for b in batches if b.num_rows):
        pairs = np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        begin = before if held is None else bool((pairs[:, 0] == held[1][:, -1]).all())
        if held is not None:
            yield held[0], held[1], np.append(held[2], begin)
        held = batch, pairs, np.concatenate([[begin], (pairs[:, 1:] == pairs[:, :-1]).all(axis=0)])
    if held is not None:
        yield held[0], held[1], np.append(held[2], after)


def _ranked(suffixes: DataFrame) -> DataFrame:
    """The ``suffixes`` that share ``(a, b)`` with another one, with ``(rank, later)``
    in its place.  ``rank`` follows the order of the pairs;
    ``later`` tells all but the first place of each.

    One range-partitioned sort: equal pairs may spread over several partitions,
    whose edges are matched through one small row per partition.
    """
    ordered = (suffixes.repartitionByRange("a", "b", "key", "line").distinct()
               .sortWithinPartitions("a", "b", "key", "line").checkpoint())

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = tail = 0
        first = last = None
        for _, pairs, same in _compared(batches):
            first = pairs[:, 0].tolist() if first is None else first
            begins = np.flatnonzero(~same[:-1])
            tail = n + int(begins[-1]) if len(begins) else tail
            n, last = n + pairs.shape[1], pairs[:, -1].tolist()
        if n:
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "n": n, "tail": tail,
                                               "first": first, "last": last}])

    schema = "part long, n long, tail long, first array<long>, last array<long>"
    parts = sorted(ordered.mapInArrow(edges, schema).collect())
    # Of each partition: rows before it, the rank of its first pair, and whether
    # that pair goes on from the partition before or its last pair into the next.
    known: dict[int, tuple[int, int, bool, bool]] = {}
    start = rank = 0
    for before, part, after in zip([None, *parts], parts, [*parts[1:], None]):
        goes_on = before is not None and before["last"] == part["first"]
        first_rank = rank if goes_on else start
        known[part["part"]] = (start, first_rank, goes_on,
                               after is not None and after["first"] == part["last"])
        rank = start + part["tail"] if part["tail"] else first_rank
        start += part["n"]

    def ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, rank, from_before, into_next = known.get(TaskContext.get().partitionId(), (0, 0, False, False))
        for batch, _, same in _compared(batches, from_before, into_next):
            # A rank is the place of the first equal pair, which may lie in an earlier batch.
            values = np.where(same[:-1], 0, np.arange(place, place + batch.num_rows))
            values[0] = rank if same[0] else place
            values = np.maximum.accumulate(values)
            place, rank = place + batch.num_rows, int(values[-1])
            yield (batch.drop_columns(["a", "b"]).append_column("rank", pa.array(values))
                   .append_column("later", pa.array(same[:-1])).filter(pa.array(same[:-1] | same[1:])))

    kept = suffixes.drop("a", "b").schema
    # Stored, since partition numbers tell the ranks and may change in a later plan.
    return ordered.mapInArrow(ranks, StructType(kept.fields).add("rank", "long").add("later", "boolean")).checkpoint()


def _lengthened(ranks: DataFrame, lines: int, count_words: bool) -> DataFrame:
    """Suffixes told apart by ``lines`` more lines than in ``ranks``, which must not be more
    than those ranks compare: by the rank of a line and that of the line so far behind."""
    order = Window.partitionBy("key").orderBy("line")
    behind = lambda c: F.max(c).over(order.rangeBetween(lines, lines))
    words = (F.sum("words").over(order.rangeBetween(0, lines - 1)) + behind("run_words")) if count_words else F.lit(0)
    return ranks.select("key", "line", "words", words.cast("long").alias("run_words"), F.col("rank").alias("a"),
                        behind("rank").alias("b")).where("b is not null")


def later_copies(keyed: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``(key, line, length)`` for every line of ``keyed(key, text)`` at which
    ``length`` lines begin that an earlier place holds too: ``min_lines`` of them or more, or
    fewer with ``min_words`` words.  A line may begin copies of several lengths."""
    # Splitting the texts is dear, and a sort by ranges reads its input twice.
    lines = _line_ids(keyed).checkpoint()
    ranks, length, copies = _ranked(lines.withColumn("run_words", F.col("words").cast("long"))), 1, []

    def found(ranks: DataFrame, length: int) -> DataFrame:
        counts = F.lit(True) if length >= min_lines else F.col("run_words") >= min_words
        return ranks.where(F.col("later") & counts).select("key", "line", F.lit(length).alias("length"))

    while not ranks.isEmpty():
        copies.append(found(ranks, length))
        for between in range(length + 1, min(2 * length, min_lines + 1)):
            copies.append(found(_ranked(_lengthened(ranks, between - length, between < min_lines)), between))
        ranks, length = _ranked(_lengthened(ranks, length, 2 * length < min_lines)), 2 * length
    return reduce(DataFrame.unionAll, copies or [found(ranks, length)])


def repeated_runs(keyed: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``(key, start, end)``: the maximal runs of lines, numbered without blank
    ones, that repeat lines of an earlier place."""
    order = Window.partitionBy("key").orderBy("line", "length")
    covered = F.max(F.col("line") + F.col("length")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (later_copies(keyed, min_lines, min_words)
            .withColumn("gap", (F.col("line") > covered).cast("int"))
            .withColumn("run", F.sum(F.coalesce("gap", F.lit(0))).over(order))
            .groupBy("key", "run").agg(F.min("line").alias("start"),
                                       F.max(F.col("line") + F.col("length")).alias("end")).drop("run"))


@F.pandas_udf(StringType())
def _without_runs(texts: pd.Series, runs: pd.Series) -> pd.Series:
    return pd.Series([without_runs(t, r) for t, r in zip(texts, runs)], dtype=object)


def without_runs(text: str | None, runs: list[dict] | None) -> str | None:
    """``text`` without the lines that ``runs`` cover; blank lines stay."""
    if text is None or runs is None:
        return text
    gone = {i for run in runs for i in range(run["start"], run["end"])}
    out, number = [], -1
    for line in text.split("\n"):
        filled = line.strip(" ") != ""
        number += filled
        if not filled or number not in gone:
            out.append(line)
    return "\n".join(out)


def mark_repeats(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its repeated ``runs`` (null without
    any) and ``kept_text``.

    Documents are ordered by ``doc_id``, null last; the earliest copy of a run
    stays.  Rows equal in id and text are one document and treated alike.  A
    null text has no lines.  Every line that occurs in the input is left in at
    least one place.
    """
    checkpoint_dir(docs.sparkSession)
    keyed = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    texts = docs.select(document_key().alias("key"), F.col("text").cast("string").alias("text"))
    runs = (repeated_runs(texts, min_lines, min_words).groupBy("key")
            .agg(F.collect_list(F.struct("start", "end")).alias("runs")))
    return (keyed.join(runs, "key", "left").drop("key").withColumn(
        "kept_text", F.when(F.col("runs").isNull(), F.col("row.text"))
        .otherwise(_without_runs("row.text", "runs"))))


def drop_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without repeated runs of lines; a document of which nothing but
    blank lines is left goes as well."""
    marked = mark_repeats(docs, min_lines, min_words)
    return (marked.where(F.col("runs").isNull() | (F.trim(F.translate("kept_text", "\n", "")) != ""))
            .withColumn("row", F.when(F.col("runs").isNull(), F.col("row"))
                        .otherwise(F.col("row").withField("text", F.col("kept_text"))))
            .select("row.*"))


def deduplicated_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, n_removed, text)``: every document under ``path`` without later
    copies of repeated line runs."""
    marked = mark_repeats(spark.read.parquet(table_path(path, "documents")).select("doc_id", "text"))
    removed = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return marked.select("row.doc_id", F.coalesce(removed, F.lit(0)).alias("n_removed"),
                         F.col("kept_text").alias("text"))
