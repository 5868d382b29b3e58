"""Toxicity by a chain of linear classifiers.

The categories of a label table are predicted one after the other.  Each model
sees which known words a text holds and the probabilities of the categories
before it.  While training, those probabilities come from models that have not
seen the document, so later models learn from honest inputs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flightops.llm.decontaminate import normalised_words
from flightops.session import checkpoint_dir
from flightops.sources.tables import table_path

# Labelled well-formedness comes first: it tells junk apart, which is not toxic.
CATEGORIES = ("quality", "toxic")
# Labelled documents used for training, and words the models know, at most.
MAX_LABELLED = 20_000
MAX_WORDS = 1 << 14
FOLDS = 2
# The bounded training set is spread over this many tasks, however large the corpus.
TRAINING_TASKS = 8
# Clean documents outside the training set score below a twentieth.
THRESHOLD = 0.2


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [[w.decode() for w in {*normalised_words(t.as_py())}] or [""] for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words, pa.list_(pa.string()))],
                                         names=["doc_id", "tokens"])


def _fit(rows: DataFrame, category: str, inputs: Sequence[str]) -> LogisticRegressionModel:
    # The L1 penalty leaves only words that tell the category.
    learner = LogisticRegression(labelCol=category, featuresCol="inputs", maxIter=25,
                                 elasticNetParam=1.0, regParam=1e-3)
    return learner.fit(_inputs(rows, inputs).select(category, "inputs"))


def _inputs(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=["words", *inputs], outputCol="inputs").transform(rows)


def _predict(rows: DataFrame, model: LogisticRegressionModel, inputs: Sequence[str],
             output: str) -> DataFrame:
    scored = model.transform(_inputs(rows, inputs))
    return (scored.withColumn(output, vector_to_array("probability")[1])
            .drop("inputs", "rawPrediction", "probability", "prediction"))


class Linear(NamedTuple):
    """One fitted category: weights of known words and of earlier categories."""

    category: str
    intercept: float
    words: dict[bytes, float]
    earlier: list[float]


class ToxicityChain(NamedTuple):
    """The final classifiers in the order of prediction."""

    models: list[Linear]

    def probabilities(self, text: str | None) -> list[float]:
        """One probability per category; a null text counts as empty."""
        words, out = {*normalised_words(text)}, []
        for model in self.models:
            score = model.intercept + sum(sorted(model.words[w] for w in model.words.keys() & words))
            score += sum(w * p for w, p in zip(model.earlier, out))
            out.append(1 / (1 + math.exp(-max(-500.0, min(500.0, score)))))
        return out

    def score(self, docs: DataFrame) -> DataFrame:
        """Each row of ``docs`` as ``row``, with ``p_<category>`` for every category."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.array([self.probabilities(t.as_py()) for t in batch["text"]])
                found = found.reshape(-1, len(self.models))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], *map(pa.array, found.T)], names=["row", *names])

        names = [f"p_{m.category}" for m in self.models]
        rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
        schema = StructType([rows.schema["row"], *[StructField(n, DoubleType()) for n in names]])
        return rows.mapInArrow(run, schema)


def _linear(category: str, model: LogisticRegressionModel, words: list[str]) -> Linear:
    weights = model.coefficients.toArray()
    return Linear(category, model.intercept,
                  {w.encode(): float(x) for w, x in zip(words, weights) if x}, weights[len(words):].tolist())


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = CATEGORIES,
          max_labelled: int = MAX_LABELLED, max_words: int = MAX_WORDS,
          folds: int = FOLDS) -> ToxicityChain | None:
    """Fit a chain on at most ``max_labelled`` labelled documents, picked by a
    hash of their id.  Label rows with a null are left out; without any labelled
    document there is no chain."""
    checkpoint_dir(docs.sparkSession)
    picked = (labels.dropna(subset=["doc_id", *categories])
              .select("doc_id", *[F.col(c).cast("double").alias(c) for c in categories])
              .orderBy(F.xxhash64("doc_id"), "doc_id", *categories).limit(max_labelled))
    # At most ``max_labelled`` short rows, so a broadcast spares the texts a shuffle.
    texts = docs.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = (texts.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(_tokens, "doc_id long, tokens array<string>").join(F.broadcast(picked), "doc_id")
            .withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(folds)))
            .repartition(TRAINING_TASKS).checkpoint())
    if rows.isEmpty():
        return None
    words = CountVectorizer(inputCol="tokens", outputCol="words", binary=True, vocabSize=max_words).fit(rows)
    rows = words.transform(rows).drop("tokens").checkpoint()
    models: list[Linear] = []
    seen: list[str] = []
    for category in categories:
        whole = _fit(rows, category, seen)
        models.append(_linear(category, whole, words.vocabulary))
        if category == categories[-1]:
            break
        parts = []
        for fold in range(folds):
            rest = rows.where(F.col("fold") != fold)
            model = whole if rest.isEmpty() else _fit(rest, category, seen)
            parts.append(_predict(rows.where(F.col("fold") == fold), model, seen, f"p_{category}"))
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.union(part)
        rows = rows.checkpoint()
        seen.append(f"p_{category}")
    return ToxicityChain(models)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those whose toxic probability is ``threshold`` or more.
    Without labelled documents nothing is rejected."""
    chain = train(docs, labels)
    if chain is None:
        return docs
    return chain.score(docs).where(F.col("p_toxic") < threshold).select("row.*")


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, p_quality, p_toxic, toxic)`` for every document under ``path``."""
    docs = spark.read.parquet(table_path(path, "documents"))
    chain = train(docs, spark.read.parquet(table_path(path, "labels")))
    if chain is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("p_quality"),
                           F.lit(None).cast("double").alias("p_toxic"), F.lit(False).alias("toxic"))
    return chain.score(docs.select("doc_id", "text")).select(
        "row.doc_id", "p_quality", "p_toxic", (F.col("p_toxic") >= THRESHOLD).alias("toxic"))
