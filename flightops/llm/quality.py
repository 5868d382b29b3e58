"""Quality by how much a text reads like trusted documents.

Words and word pairs are hashed into buckets.  Two multinomials over the buckets,
one of trusted documents and one of the whole corpus, give every bucket a log
likelihood ratio; a document's score is the mean over its words and pairs.
Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flightops.session import checkpoint_dir
from flightops.sources.tables import table_path

BUCKETS = 1 << 16
# Ratios are whole millionths of a nat, so sums do not depend on their order.
UNIT = 1_000_000
MIN_SCORE = -0.1
# Trusted documents that the likelihood ratio is learned from, at most.
MAX_TRUSTED = 100_000
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
_SPACE = r"[\x20\x09-\x0D]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def text_words() -> Column:
    """Words of ``text`` between ASCII white space."""
    return F.array_remove(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), _SPACE + "+"), "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside runs of ``window`` words that occur more than once in a text."""
    def covered(hashes: Column) -> Column:
        marked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(marked, lambda m: F.sort_array(F.filter(F.transform(m, lambda x, k: F.when(
            F.get(m, k - 1)["h"].eqNullSafe(x["h"]) | F.get(m, k + 1)["h"].eqNullSafe(x["h"]), x["i"])),
            lambda i: i.isNotNull())))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(twice, start, lambda a, i: F.struct(
            (i + window).alias("end"), (a["n"] + i + window - F.greatest(a["end"], i)).alias("n")))["n"]

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)),
                         lambda i: F.xxhash64(F.slice(words, i, window)))
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(_let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))))


def measures(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, its ``words``, and counts for plain rules."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    return docs.select(F.struct("*").alias("row"), _let(text_words(), lambda w: F.struct(
        w.alias("words"), F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"))).alias("m")).select("row", "m.*")


def fails_plain_rules() -> Column:
    """Too few words, or too many of them in repeated runs."""
    return ((F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT))


def _buckets(words: Column) -> Column:
    """Buckets of all words and pairs of neighbouring words."""
    place = lambda *c: F.pmod(F.xxhash64(*c), F.lit(BUCKETS)).cast("int")
    return _let(words, lambda w: F.concat(F.transform(w, lambda x: place(x)), F.slice(F.transform(
        w, lambda x, i: place(x, F.get(w, i + 1))), 1, F.greatest(F.size(w) - 1, F.lit(0)))))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """``(bucket, ratio)``, at most ``BUCKETS`` rows: the log likelihood ratio of
    trusted documents, those with an id in ``trusted(doc_id)``, against all.
    ``BUCKETS`` grams of the whole corpus are added to the trusted ones, so few
    trusted documents say little.  Of more than ``max_trusted`` ids, picked by a hash,
    the rest count as ordinary; so the ids can be sent to the texts, which stay put."""
    known = (trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
             .withColumn("known", F.lit(1)))
    counts = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left")
              .select("known", F.explode(_buckets(text_words())).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("known").alias("good")))
    total = counts.agg(F.sum("raw").alias("raws"), F.sum("good").alias("goods"))
    corpus = F.col("raw") / F.col("raws")
    target = (F.col("good") + BUCKETS * corpus) / (F.col("goods") + BUCKETS)
    return counts.join(F.broadcast(total)).select(
        "bucket", F.round(F.log(target / corpus) * UNIT).cast("long").alias("ratio"))


def judged(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id`` of each row of ``docs`` with its ``measures``, ``base_failed``,
    ``score`` and ``kept``.

    ``score`` is the mean log likelihood ratio in nats.  A document is kept if it
    passes the plain rules and scores ``min_score`` or more; the threshold is the
    same for every document.  Null and blank texts have no words, no score and
    are not kept.  Without trusted documents all buckets are alike.
    """
    checkpoint_dir(docs.sparkSession)
    ratios = bucket_ratios(docs, trusted).checkpoint()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    # The number ties a row's buckets together inside this one pass.
    rows = measures(docs).withColumn("number", F.monotonically_increasing_id())
    # At most one short row per bucket is broadcast.
    return (rows.select("row.doc_id", *counts, "number", F.explode_outer(_buckets(F.col("words"))).alias("bucket"))
            .join(F.broadcast(ratios), "bucket", "left")
            .groupBy("number", "doc_id", *counts)
            .agg((F.sum("ratio") / F.count("bucket") / UNIT).alias("score")).drop("number")
            .withColumn("base_failed", fails_plain_rules())
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("score") >= min_score, F.lit(False))))


def quality_report(spark: SparkSession, path: str) -> DataFrame:
    """Measures and verdict for every document under ``path``; documents labelled
    as good are the trusted ones."""
    docs = spark.read.parquet(table_path(path, "documents"))
    trusted = spark.read.parquet(table_path(path, "labels")).where("quality = 1")
    return judged(docs, trusted).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                        "n_repeat_words", "base_failed", "kept", "score")
