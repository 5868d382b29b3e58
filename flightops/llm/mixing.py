"""Mixing sources to target weights by entropy balancing.

Every document gets a repetition rate.  Among all rates whose token sums meet the
constraints, entropy balancing picks those that stray least from taking each
token once.  They have the form ``exp(sum of duals)``, capped, with one dual per
constraint; Newton steps on the convex dual problem find them, each from token
sums that Spark aggregates.  Rates then become whole copies whose tokens add up
to what the rates ask for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from flightops.llm.rows import document_key
from flightops.session import checkpoint_dir
from flightops.sources.tables import table_path

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)
# Documents that one rounding pass takes together.
BLOCK_ROWS = 2_000
NEWTON_STEPS = 60
SOLVER_STEPS = 200


def token_count():
    """Words of ``text`` between ASCII white space; none for a null text."""
    return F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")),
                      F.lit(0)).cast("long")


def shared_targets(sizes: Mapping[str | None, int], weights: Sequence[int] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Token targets that share the total of ``sizes`` by weight.

    Sources in code point order, null last, take the ``weights`` in turn.  No
    target exceeds ``max_copies`` times its source; what that leaves over is
    shared again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, free = float(sum(sizes.values())), order
    while free:
        total = sum(weight[s] for s in free)
        full = [s for s in free if left * weight[s] > max_copies * sizes[s] * total]
        if not full:
            return targets | {s: left * weight[s] / total for s in free}
        for s in full:
            targets[s] = float(max_copies * sizes[s])
            left -= targets[s]
        free = [s for s in free if s not in targets]
    return targets


def _newton_step(gap: np.ndarray, weight: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Solve ``H x = gap`` by conjugate gradients.

    ``H`` is the curvature of the dual: two constraints meet in it by the ``weight`` of
    the cells that both touch.  Row i of ``places`` lists the constraints of cell i, so
    the product with a vector needs no matrix.  The last place means no constraint.
    """
    def curve(x: np.ndarray) -> np.ndarray:
        pull = weight * np.append(x, 0.0)[places].sum(axis=1)
        return np.bincount(places.ravel(), np.repeat(pull, places.shape[1]), len(x) + 1)[:-1] + 1e-9 * x

    # Scaling by the diagonal solves constraints that do not overlap in one go.
    scale = 1 / np.maximum(np.bincount(places.ravel(), np.repeat(weight, places.shape[1]), len(gap) + 1)[:-1], 1e-9)
    x, rest = np.zeros(len(gap)), gap.copy()
    way = scaled = scale * rest
    for _ in range(SOLVER_STEPS):
        if not np.any(np.abs(rest) > 1e-12 * np.abs(gap).max()):
            break
        bent = curve(way)
        length = (rest @ scaled) / (way @ bent)
        x, left = x + length * way, rest - length * bent
        scaled_left = scale * left
        way = scaled_left + (left @ scaled_left) / (rest @ scaled) * way
        rest, scaled = left, scaled_left
    return x


def balance(cells: DataFrame, targets: Mapping[str, Mapping[str | None, float]],
            max_copies: float = MAX_COPIES) -> DataFrame:
    """``cells`` with the ``rate`` that balances their ``tokens``.

    ``targets`` gives, per column of ``cells``, the tokens wanted for its values;
    a value without a target is unconstrained.  Constraints of several columns
    may overlap.  Each step aggregates, in Spark, the tokens that the current
    duals take for every combination of constraints, so the driver holds one row
    per combination, however many documents there are.  Targets that contradict each
    other are met as nearly as the last step came.
    """
    columns, spark = list(targets), cells.sparkSession
    constraints = [(c, v) for c in columns for v in targets[c]]
    wanted = np.array([targets[c][v] for c, v in constraints])
    duals = np.zeros(len(constraints))
    top = math.log(max_copies)

    def with_duals(duals: np.ndarray) -> DataFrame:
        """``cells`` with ``dual__place`` and ``dual__value`` of each constraint column."""
        out = cells
        for c in columns:
            rows = [(v, i, float(duals[i])) for i, (name, v) in enumerate(constraints) if name == c]
            schema = StructType([StructField("dual__key", cells.schema[c].dataType),
                                 StructField(f"dual__place_{c}", LongType()), StructField(f"dual__value_{c}", DoubleType())])
            out = out.join(F.broadcast(spark.createDataFrame(rows, schema)),
                           F.col(c).eqNullSafe(F.col("dual__key")), "left").drop("dual__key")
        return out

    exponent = sum((F.coalesce(F.col(f"dual__value_{c}"), F.lit(0.0)) for c in columns), F.lit(0.0))
    for _ in range(NEWTON_STEPS if constraints else 0):
        sums = (with_duals(duals).groupBy(*[F.coalesce(f"dual__place_{c}", F.lit(len(constraints))) for c in columns])
                .agg(F.sum(F.col("tokens") * F.exp(F.least(exponent, F.lit(top)))), F.first(exponent)).toPandas().to_numpy())
        places, taken = sums[:, :-2].astype(np.int64), sums[:, -2].astype(float)
        reached = np.bincount(places.ravel(), np.repeat(taken, len(columns)), len(constraints) + 1)[:-1]
        gap = wanted - reached
        if np.all(np.abs(gap) <= 1e-9 * np.maximum(wanted, 1)):
            break
        # Capped rates do not move with their duals.
        duals = duals + np.clip(_newton_step(gap, np.where(sums[:, -1] <= top, taken, 0.0), places), -1, 1)
    # Rounded, so that the order in which sums were added cannot show.
    return (with_duals(duals).withColumn("rate", F.exp(F.round(F.least(exponent, F.lit(top)), 7)))
            .select(*cells.columns, "rate"))


def whole_copies(rated: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``rated(key, source, block, size, rate, ...)`` with whole ``copies``.

    Inside a block the longest documents come first, and each takes the tokens
    that rounding left over so far; a block ends within about half its shortest
    document of what its rates ask for.
    """
    def rounded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, owed = None, 0.0
        for frame in frames:
            copies = []
            for source, block, size, rate in zip(frame["source"], frame["block"], frame["size"],
                                                 frame["rate"]):
                if (source, block) != group:
                    group, owed = (source, block), 0.0
                low, high = math.floor(rate + 1e-6), min(math.ceil(rate - 1e-6), max_copies)
                n = min(max(math.floor((rate * size + owed) / size + 0.5), low), high) if size else min(
                    round(rate), max_copies)
                owed += (rate - n) * size
                copies.append(n)
            yield frame.assign(copies=copies)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rated.schema) + ", copies long"
    return (rated.repartition("source", "block")
            .sortWithinPartitions("source", "block", F.desc("size"), "key")
            .mapInPandas(rounded, schema))


def mixed(docs: DataFrame) -> DataFrame:
    """``(key, source, block, size, tokens, target, rate, copies)`` for every row.

    ``key`` is the document key.  Sources share the corpus's tokens by
    ``shared_targets``.  Null and blank texts have size 0; a null source is a
    source of its own.  Reruns give the same copies.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(document_key().alias("key"), F.col("source").cast("string").alias("source"),
                        token_count().alias("size")).checkpoint()
    cells = sized.groupBy("source").agg(F.sum("size").alias("tokens"), F.count("*").alias("n")).checkpoint()
    # One short row per source: what a mix is configured by.
    targets = shared_targets({r.source: r.tokens for r in cells.toLocalIterator()})
    spark = docs.sparkSession
    wanted = spark.createDataFrame([(s, t) for s, t in targets.items()], "source string, target double")
    same = F.col("a.source").eqNullSafe(F.col("b.source"))
    rates = (balance(cells, {"source": targets}).alias("a").join(F.broadcast(wanted).alias("b"), same)
             .select("a.*", "b.target"))
    block = F.pmod(F.xxhash64("a.key"), F.ceil(F.col("b.n") / BLOCK_ROWS))
    # One short row per source again, so a source with most rows stays spread out.
    return whole_copies(sized.alias("a").join(F.broadcast(rates).alias("b"), same).select(
        "a.key", "a.source", block.alias("block"), "a.size", "b.tokens", "b.target", "b.rate"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those that the mix leaves out, and how often it takes each
    in ``copies`` (which replaces a column of that name)."""
    copies = mixed(docs).where("copies > 0").groupBy("key").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "copies"]).alias("row"),
                       document_key().alias("key"))
    return rows.join(copies, "key").select("row.*", "copies")


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` of the ``documents`` table:
    words of the document and its source, the words wanted from that source, and
    those the mix takes from the document."""
    taken = mixed(spark.read.parquet(table_path(path, "documents")))
    return taken.select("key.id", "size", "tokens", "target", (F.col("copies") * F.col("size")),
                        ).toDF("doc_id", "size", "source_size", "target", "taken")
