"""Text quality learned by comparing documents (Bradley-Terry model).

Every document has a strength, a weighted sum of plain measures of its text, and one
document is preferred to another with a probability that grows with the difference of
their strengths.  The weights are those under which labelled good documents beat
labelled bad ones most convincingly: a logistic regression on differences of measures.
Strengths have no zero of their own, so the boundary is a quantile of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from flightops.llm.words import IS_WORD, hash_words, mix, pieces, split_words
from flightops.session import checkpoint_dir
from flightops.sources.tables import table_path

# Rivals that every labelled document meets, and comparisons that one task learns from.
RIVALS = 8
TASK_PAIRS = 50_000
# Percentiles are right to one document in this many.
RANK_ACCURACY = 100_000
# Documents that score less than this are taken as bad.
CUT = 0.3
# One document in this many is kept out of training.
FOLDS = 5
# Share of the documents around the boundary quantile between which the boundary lies.
MARGIN = 0.01
_KINDS = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "stop": ".,;:?",
    "call": "!",
    "bar": "|",
    "symbol": "\"#$%&'()*+-/<=>@[\\]^_`{}~",
    "line": "\n",
}
MEASURES = (*_KINDS, "non_ascii", "log_words", "word_length", "one_byte_words", "new_words",
            "repeated_neighbours", "symbol_words")
_MEASURED = StructField("x", ArrayType(DoubleType()))


def _flags(characters: str) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(characters.encode())] = True
    return flags


def _counts(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set between successive ``offsets``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def text_measures(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` per text: shares of kinds of characters among all bytes
    that are not white space, and shares of kinds of words.  A null text counts as
    empty, and an empty one has no share of anything."""
    out = [np.zeros((0, len(MEASURES)))]
    symbol = _flags(_KINDS["symbol"] + _KINDS["call"] + _KINDS["bar"])
    for _, data, offsets in pieces(texts):
        words = split_words(data, offsets)
        n_words = np.diff(words.first)
        text = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
        hashes = hash_words(words)
        # Telling equal words of different texts apart takes one more mixing step.
        first_seen = np.zeros(len(hashes), dtype=bool)
        first_seen[np.unique(mix(hashes ^ mix(text + np.uint64(1))), return_index=True)[1]] = True
        same = np.zeros(len(hashes), dtype=bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        n, size = np.maximum(n_words, 1), np.maximum(_counts(IS_WORD[data], offsets), 1)
        out.append(np.stack([
            *[_counts(_flags(kind)[data], offsets) / size for kind in _KINDS.values()],
            _counts(data >= 128, offsets) / size,
            np.log1p(n_words),
            np.log(np.maximum(size / n, 1)),
            _counts(words.ends - words.starts == 1, words.first) / n,
            _counts(first_seen, words.first) / n,
            _counts(same, words.first) / n,
            _counts(symbol[data[words.ends - 1]], words.first) / n], axis=1))
    return np.concatenate(out)


class Ranking(NamedTuple):
    """Weights of the measures, and the strength that scores ``CUT``."""

    weights: list[float]
    boundary: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is preferred to one on the boundary, shifted so
        that the boundary itself scores ``CUT``."""
        lead = text_measures(texts) @ np.array(self.weights) - self.boundary
        return 1 / (1 + np.exp(-np.clip(lead + math.log(CUT / (1 - CUT)), -500, 500)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Each row of ``docs`` as ``row``, with its ``score`` from 0 to 1."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([batch["row"], pa.array(self.scores(batch["text"]))],
                                                 names=["row", "score"])

        rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
        return rows.mapInArrow(run, StructType([rows.schema["row"], StructField("score", DoubleType())]))


def _measured(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with the measures ``x`` in place of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = pa.array(list(text_measures(batch["text"])), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], measures], names=["doc_id", "x"])

    return docs.mapInArrow(run, StructType([docs.schema["doc_id"], _MEASURED]))


def _placed(rows: DataFrame) -> DataFrame:
    """``rows(doc_id, good, x)`` with their ``place``, from 0, among the ``size`` rows of the
    same kind, in the order of a hash.  Ranges of the hash are numbered apart, each after
    the rows of the ranges before it, so no task sees all rows of a kind."""
    hashed = rows.withColumn("hash", F.xxhash64("doc_id")).withColumn("part", F.shiftright("hash", 52))
    kind = Window.partitionBy("good")
    starts = (hashed.groupBy("good", "part").agg(F.count("*").alias("n"))
              .select("good", "part", F.sum("n").over(kind).alias("size"),
                      (F.sum("n").over(kind.orderBy("part")) - F.col("n")).alias("start")))
    order = Window.partitionBy("good", "part").orderBy("hash", "doc_id")
    # At most 4,096 ranges of each kind are broadcast.
    return (hashed.withColumn("within", F.row_number().over(order) - 1).join(F.broadcast(starts), ["good", "part"])
            .select("good", "x", (F.col("start") + F.col("within")).alias("place"), "size"))


def preference_pairs(rows: DataFrame, rivals: int = RIVALS) -> DataFrame:
    """``(label, difference)``: every row of ``rows(doc_id, good, x)`` against up to
    ``rivals`` of the other kind, dealt in turn; ``label`` is 1 if the row is preferred."""
    numbered = _placed(rows)
    others = numbered.select((~F.col("good")).alias("good"), F.col("x").alias("y"),
                             F.col("place").alias("rival"), F.col("size").alias("n_rivals"))
    sizes = F.broadcast(others.select("good", "n_rivals").distinct())
    turns = F.sequence(F.lit(0).cast("long"), F.least(F.lit(rivals).cast("long"), "n_rivals") - 1)
    return (numbered.join(sizes, "good").withColumn("turn", F.explode(turns))
            .withColumn("rival", (F.col("place") * rivals + F.col("turn")) % F.col("n_rivals"))
            .join(others.drop("n_rivals"), ["good", "rival"])
            .select(F.col("good").cast("double").alias("label"),
                    array_to_vector(F.zip_with("x", "y", lambda a, b: a - b)).alias("difference")))


def train(docs: DataFrame, labels: DataFrame, rivals: int = RIVALS) -> Ranking:
    """Learn to rank from all ``labels(doc_id, quality)``, where 1 is good and 0 bad.

    Labels with a null are left out; of conflicting ones, or of several texts with one
    id, the smallest counts.  Unless there are good and bad ones, all texts score ``CUT``.
    """
    checkpoint_dir(docs.sparkSession)
    kinds = (labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
             .agg((F.min("quality") >= 1).alias("good")))
    # Measured before the join, so that it moves a few numbers for each text and not the text.
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("doc_id is not null")
    rows = (_measured(texts).join(kinds, "doc_id").groupBy("doc_id")
            .agg(F.min(F.struct("good", "x")).alias("row")).select("doc_id", "row.*").checkpoint())
    n, share = rows.agg(F.count("*"), F.avg((~F.col("good")).cast("int"))).first()
    if share in (None, 0, 1):
        return Ranking([0.0] * len(MEASURES), 0.0)
    # Every step of the fit visits all tasks, so small ones would cost more than they save.
    pairs = preference_pairs(rows, rivals).coalesce(math.ceil(n * rivals / TASK_PAIRS)).checkpoint()
    model = LogisticRegression(featuresCol="difference", fitIntercept=False, regParam=1e-3, maxIter=50).fit(pairs)
    weights = model.coefficients.toArray().tolist()
    strength = F.aggregate(F.zip_with("x", F.array(*map(F.lit, weights)), lambda a, b: a * b),
                           F.lit(0.0), lambda a, b: a + b)
    around = [max(share - MARGIN, 0.0), min(share + MARGIN, 1.0)]
    below, above = rows.agg(F.percentile_approx(strength, around, RANK_ACCURACY)).first()[0]
    return Ranking(weights, (below + above) / 2)


def held_out(doc_id: Column, folds: int = FOLDS) -> Column:
    """Whether a document is kept out of training, to test on: one in ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == 0


def quality_ranking(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document under ``path``, learned
    from the labels of those that are not held out."""
    docs = spark.read.parquet(table_path(path, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(path, "labels")).select("doc_id", "quality")
    ranking = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return ranking.score(docs).select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                                      (F.col("score") >= CUT).cast("int").alias("predicted"))
