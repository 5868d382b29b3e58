"""Fill-in-the-middle training texts: a span is cut out and moved to the end.

Cuts fall between code points, but only bytes are looked at.  The texts of a batch
are viewed as 64-bit words of eight bytes; arithmetic on whole words marks the last
byte of every code point, counting bits gives the code points per word, a search in
their running total finds the word that holds the k-th one, and a multiplication
adds up the marks inside that word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flightops.llm.words import pieces
from flightops.sources.tables import table_path

PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
_HIGH = np.uint64(0x8080808080808080)
_LOW = np.uint64(0x0101010101010101)


class Markers(NamedTuple):
    """What stands before each part.  All begin with a character that no marker
    holds elsewhere, so that none can arise where a text and a marker meet."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def pattern(self) -> str:
        first = {m[:1] for m in self}
        if len({*self}) < 3 or len(first) != 1 or any(m[:1] in ("", *m[1:]) for m in self):
            raise ValueError(f"markers must differ and share a first character used once: {self}")
        return "|".join(re.sub(r"(\W)", r"\\\1", m) for m in self)


class CodePoints:
    """Places of code points in a buffer of valid UTF-8."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros((len(data) // 8 + 2) * 8, dtype=np.uint8)
        padded[:len(data)] = data
        words = padded.view("<u8")
        # A byte 10xxxxxx continues a code point; any other one begins the next.
        begins = ~(words & ~(words << np.uint64(1))) & _HIGH
        self.ends = begins >> np.uint64(8)
        self.ends[:-1] |= begins[1:] << np.uint64(56)
        self.total = np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)

    def before(self, offsets: np.ndarray) -> np.ndarray:
        """How many code points end before each byte offset."""
        word, byte = offsets >> 3, (offsets & 7).astype(np.uint64)
        inside = self.ends[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
        return np.where(word > 0, self.total[word - 1], 0) + np.bitwise_count(inside)

    def end_of(self, numbers: np.ndarray) -> np.ndarray:
        """The byte offset behind the code point of each number, counted from 1."""
        word = np.searchsorted(self.total, numbers)
        rest = (numbers - np.where(word > 0, self.total[word - 1], 0)).astype(np.uint64)
        # Byte i of the product counts the marks in bytes 0 to i.
        sums = (self.ends[word] >> np.uint64(7)) * _LOW
        reached = ((sums | _HIGH) - rest * _LOW) & _HIGH
        return word * 8 + 9 - np.bitwise_count(reached)


def cut_texts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> Iterator[tuple]:
    """``(n, a, b, parts)`` for every text: its code points, the two cuts, which are
    the draws ``first`` and ``second`` modulo ``n + 1`` in order, and the bytes
    before, between and behind them."""
    for row, data, offsets in pieces(texts):
        points = CodePoints(data)
        before = points.before(offsets)
        n = np.diff(before)
        rows = slice(row, row + len(n))
        cuts = np.sort(np.stack([first[rows] % (n + 1), second[rows] % (n + 1)]), axis=0)
        at = np.where(cuts > 0, points.end_of(np.maximum(before[:-1] + cuts, 1)), offsets[:-1])
        for i, (a, b) in enumerate(at.T):
            yield n[i], cuts[0, i], cuts[1, i], (data[offsets[i]:a].tobytes(), data[a:b].tobytes(),
                                                 data[b:offsets[i + 1]].tobytes())


def _draw(number: int, seed: int) -> Column:
    """The ``number``-th unsigned 32-bit draw of a document, always the same."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, number * 8 + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, markers: Markers = Markers(),
                   plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Each row of ``docs`` as ``row``, its code points ``n``, ``form``, ``output``, and
    ``prefix_chars`` and ``middle_chars``, null where nothing was moved.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: the text itself.  Plain are ``plain_percent`` of the documents, empty
    texts, and those that hold a marker.  The other percentage is the share of ``spm``
    among the rest.  Draws depend on ``seed`` and ``doc_id`` only, so rows of one id are
    drawn alike; a null id counts as an empty one and a null text as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = ((text == "") | text.rlike(markers.pattern()) | (_draw(2, seed) % 100 >= 100 - plain_percent))
    form = F.when(plain, "plain").when(_draw(3, seed) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), form.alias("form"),
                       _draw(0, seed).alias("first"), _draw(1, seed).alias("second"))
    marks = {k: v.encode() for k, v in markers._asdict().items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = cut_texts(batch["text"], batch["first"].to_numpy(), batch["second"].to_numpy())
            out = []
            for form, (n, a, b, (prefix, middle, suffix)) in zip(batch["form"].to_pylist(), cuts):
                if form == "plain":
                    out.append((n, prefix + middle + suffix, None, None))
                    continue
                order = [marks["prefix"] + prefix, marks["suffix"] + suffix]
                if form == "spm":
                    order.reverse()
                out.append((n, b"".join([*order, marks["middle"], middle]), a, b - a))
            n, output, before, moved = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(n, pa.int64()), batch["form"],
                 pa.array(output, pa.binary()).cast(pa.string()),
                 pa.array(before, pa.int64()), pa.array(moved, pa.int64())], names=schema.names)

    schema = StructType([rows.schema["row"], StructField("n", LongType()), rows.schema["form"],
                         StructField("output", StringType()), StructField("prefix_chars", LongType()),
                         StructField("middle_chars", LongType())])
    return rows.mapInArrow(run, schema)


def restored_text(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text from which ``fill_in_middle`` made ``output`` in ``form``."""
    parts = F.split(output, markers.pattern())
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def fill_in_middle_digests(spark: SparkSession, path: str) -> DataFrame:
    """How every document under ``path`` is cut, with SHA-256 digests of the training
    text and of the text restored from it."""
    docs = spark.read.parquet(table_path(path, "documents")).select("doc_id", "text")
    return fill_in_middle(docs).select(
        "row.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
