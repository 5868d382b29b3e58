"""Spelling variants of words: those one insertion, deletion or replacement apart.

Every word is marked with a terminator and rotated to each place.  Two words that
differ in one character have rotations that agree up to that character, and a word
without the character has a rotation that ends there.  Sorted by what precedes the
edited character, all of them lie side by side: one group holds every word that has
some character, or none, at one place of one pattern.  A group has at most as many
members as the alphabet has letters, whatever the corpus, so it is scanned as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flightops.session import checkpoint_dir
from flightops.sources.tables import table_path

RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# No word holds the terminator.
END = "$"
MIN_LENGTH = 7
MIN_COUNT = 2
# A word is a variant of a near one that occurs this many times as often.
RATIO = 10
# One run in this many loses a character.
TYPING_ERRORS = 31


def with_typing_error(word: Column, every: int = TYPING_ERRORS) -> Column:
    """``word`` without one of its characters in about one case in ``every``, chosen by
    ``doc_id`` and the word, as a typist would drop one now and then."""
    draw = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), word))
    at = (draw % F.length(word)).cast("int")
    return F.when(draw % every != 0, word).otherwise(
        F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word))))


def word_counts(docs: DataFrame, change: Callable[[Column], Column] | None = None,
                min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: runs of Latin letters in the texts with A to Z in lower case, their
    occurrences counted after ``change``, without short and rare ones.  A null text has
    none; a repeated row counts again."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(RUN), F.lit(0))
    # No change makes a word longer, so short runs can go before anything else.
    long = F.filter(runs, lambda w: F.length(w) >= min_length)
    words = docs.select("doc_id", F.explode(long).alias("run")).withColumn("run", F.translate("run", UPPER, LOWER))
    return (words.select((change(F.col("run")) if change else F.col("run")).alias("word"))
            .where(F.length("word") >= min_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _rotations(words: DataFrame) -> DataFrame:
    """``(gap, word, n, edited, first)``.  ``gap`` is the marked word rotated to begin
    behind an edited character, without that character; or to begin anywhere, where it
    has none.  ``first`` marks the first of equal characters in a row, since leaving out
    any of them gives the same word."""
    word, size = F.col("word"), F.length("word")

    def gap(before: Column, after: Column) -> Column:
        return F.concat(F.substring(word, after + 1, size), F.lit(END), F.substring(word, F.lit(1), before))

    edited = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        gap(i, i + 1).alias("gap"), F.lit(True).alias("edited"),
        ((i == 0) | (F.substring(word, i, F.lit(1)) != F.substring(word, i + 1, F.lit(1)))).alias("first")))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        gap(i, i).alias("gap"), F.lit(False).alias("edited"), F.lit(False).alias("first")))
    return words.select("word", "n", F.inline(F.concat(edited, whole)))


def neighbours(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for every word of the distinct ``words(word, n)`` with a
    near one: how many there are, and the commonest as ``(fewer, word)``, where
    ``fewer`` is minus its count; of equally common ones the first in code-point order.

    No pairs are listed: a member's commonest neighbour is the first or second of its
    group, and the number of its neighbours follows from the group's size.
    """
    member = F.struct((-F.col("n")).alias("fewer"), "word", "edited", "first")
    groups = (_rotations(words).groupBy("gap").agg(F.sort_array(F.collect_list(member)).alias("members"))
              .where(F.size("members") > 1)
              .withColumn("n_edited", F.size(F.filter("members", lambda m: m["edited"])))
              .withColumn("n_first", F.size(F.filter("members", lambda m: m["first"]))))
    has_whole = (F.size("members") > F.col("n_edited")).cast("long")
    found = F.transform("members", lambda m, k: F.struct(
        m["word"].alias("word"),
        F.when(~m["edited"], F.col("n_first")).otherwise(
            F.col("n_edited") - 1 + has_whole * m["first"].cast("long")).alias("near"),
        F.get("members", F.when(k == 0, 1).otherwise(0)).alias("other")))
    return (groups.select(F.inline(found))
            .groupBy("word").agg(F.sum("near").alias("n_near"),
                                 F.min(F.struct("other.fewer", "other.word")).alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the links ``forms(word, form)`` end.  Every round doubles
    the steps taken; counts rise along a chain by a fixed factor, so it is short."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(after, "root", "left_semi").isEmpty():
            return links
        links = (links.join(after, "root", "left")
                 .select("word", F.coalesce("further", "root").alias("root")).checkpoint())


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of the distinct
    ``words(word, n)``.

    ``form`` is the commonest near word if it occurs at least ``ratio`` (over 1) times as
    often, else null; ``root`` is reached by going from form to form, and is the word
    itself if it has none.  Without words the result is empty.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or forms could run in circles")
    checkpoint_dir(words.sparkSession)
    form_n = -F.col("best.fewer")
    known = (words.select("word", "n").join(neighbours(words), "word", "left")
             .withColumn("form_n", F.when(form_n >= ratio * F.col("n"), form_n))
             .select("word", F.when(F.col("form_n").isNotNull(), F.col("best.word")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n").checkpoint())
    return (known.join(_roots(known.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def corpus_spelling_variants(spark: SparkSession, path: str) -> DataFrame:
    """Spelling variants among the words of all documents under ``path``, some of which
    lose a character first."""
    checkpoint_dir(spark)
    docs = spark.read.parquet(table_path(path, "documents")).select("doc_id", "text")
    return spelling_variants(word_counts(docs, with_typing_error).checkpoint())
