"""Ordered-sequence and interval helpers that stay balanced under skew.

A plain window partitioned by an entity key sends all of that entity's rows to
one task.  These helpers split each entity's rows into chunks of an
order-compatible chunk column, work inside the chunks, and stitch chunk
boundaries with a small per-chunk summary table, so a key holding a large
share of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from flightops.functions.timecalc import wall_clock_units


def with_previous(df: DataFrame, key: str, chunk: Column, order: Sequence[str],
                  carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``order`` and ``carry``: the values of
    the previous row of the same ``key`` in ``order`` (NULL for the first).

    ``chunk`` must not decrease along ``order`` within a key (for example the
    month of a timestamp that leads the order).
    """
    fields = list(dict.fromkeys([*order, *carry]))
    packed = F.struct(*[F.col(c) for c in fields])
    chunked = df.withColumn("seq__chunk", chunk).withColumn("seq__row", packed)
    w = Window.partitionBy(key, "seq__chunk").orderBy(*[F.col(c) for c in order])
    local = chunked.withColumn("seq__prev", F.lag("seq__row").over(w))
    # Last row of every chunk; the previous chunk's last row is the
    # predecessor of a chunk's first row.  One row per (key, chunk).
    last = (chunked.groupBy(key, "seq__chunk").agg(F.max("seq__row").alias("seq__last")))
    wc = Window.partitionBy(key).orderBy("seq__chunk")
    carry_in = last.select(key, "seq__chunk",
                           F.lag("seq__last").over(wc).alias("seq__carry"))
    out = (local.join(carry_in, [key, "seq__chunk"], "left")
           .withColumn("seq__prev", F.coalesce("seq__prev", "seq__carry")))
    for c in fields:
        out = out.withColumn(prefix + c, F.col("seq__prev")[c])
    return out.drop("seq__chunk", "seq__row", "seq__prev", "seq__carry")


def with_next(df: DataFrame, key: str, chunk: Column, order: Sequence[str],
              carry: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Like :func:`with_previous`, for the following row of the same key."""
    fields = list(dict.fromkeys([*order, *carry]))
    packed = F.struct(*[F.col(c) for c in fields])
    chunked = df.withColumn("seq__chunk", chunk).withColumn("seq__row", packed)
    w = Window.partitionBy(key, "seq__chunk").orderBy(*[F.col(c) for c in order])
    local = chunked.withColumn("seq__next", F.lead("seq__row").over(w))
    first = (chunked.groupBy(key, "seq__chunk").agg(F.min("seq__row").alias("seq__first")))
    wc = Window.partitionBy(key).orderBy("seq__chunk")
    carry_in = first.select(key, "seq__chunk",
                            F.lead("seq__first").over(wc).alias("seq__carry"))
    out = (local.join(carry_in, [key, "seq__chunk"], "left")
           .withColumn("seq__next", F.coalesce("seq__next", "seq__carry")))
    for c in fields:
        out = out.withColumn(prefix + c, F.col("seq__next")[c])
    return out.drop("seq__chunk", "seq__row", "seq__next", "seq__carry")


def overlapping_pairs(intervals: DataFrame, key: str, item: str, start: str, end: str,
                      bucket_minutes: int = 360) -> DataFrame:
    """Unordered pairs of distinct items of one ``key`` whose half-open intervals
    [start, end) intersect; empty intervals (end <= start) take no part.

    A range join on time buckets: each interval is listed under every bucket
    it covers, and matched only with items that *start* in that bucket, so a
    pair is found once (in the bucket of the later start) and only items close
    in time are ever compared.  Returns ``key, first, second, a_start, a_end,
    b_start, b_end`` with ``first < second``.
    """
    width = bucket_minutes * 60
    base = (intervals.where(F.col(end) > F.col(start))
            .select(key, F.col(item).alias("it"), F.col(start).alias("s"), F.col(end).alias("e")))

    def bucket(c: Column) -> Column:
        return wall_clock_units(c, width)

    covering = base.withColumn(
        "bucket", F.explode(F.sequence(bucket(F.col("s")), bucket(F.col("e")))))
    starting = base.withColumn("bucket", bucket(F.col("s")))
    a = covering.select(key, "bucket", F.col("it").alias("a_it"), F.col("s").alias("a_s"),
                        F.col("e").alias("a_e"))
    b = starting.select(key, "bucket", F.col("it").alias("b_it"), F.col("s").alias("b_s"),
                        F.col("e").alias("b_e"))
    later = (F.col("a_s") < F.col("b_s")) | ((F.col("a_s") == F.col("b_s"))
                                             & (F.col("a_it") < F.col("b_it")))
    pairs = a.join(b, [key, "bucket"]).where(
        later & (F.col("b_s") < F.col("a_e")) & (F.col("a_it") != F.col("b_it")))
    return pairs.select(
        key,
        F.least("a_it", "b_it").alias("first"), F.greatest("a_it", "b_it").alias("second"),
        "a_s", "a_e", "b_s", "b_e")


def count_points_before(points: DataFrame, queries: DataFrame, key: str, ids: Sequence[str],
                        series: Sequence[int] = (0,), chunk_seconds: int = 3600) -> DataFrame:
    """For every query row ``(key, t, inclusive, series, *ids)``, the number of
    point rows ``(key, t, series)`` of the same key and series with time < t
    (<= t when inclusive).

    A skew-safe as-of rank: points and queries are merged in time order
    inside (key, time chunk) groups, and each chunk adds the number of points
    in the key's earlier chunks, taken from a one-row-per-chunk summary.
    All series share one pass.  Returns ``(*ids, series, count)``.
    """
    chunk = wall_clock_units("t", chunk_seconds)
    id_nulls = [F.lit(None).cast(queries.schema[c].dataType).alias(c) for c in ids]
    pts = points.select(key, "t", "series", F.lit(1).alias("ord"), F.lit(1).alias("is_point"),
                        *id_nulls)
    # At equal times a strict query sorts before the points, an inclusive one after.
    qs = queries.select(key, "t", "series",
                        F.when(F.col("inclusive"), 2).otherwise(0).alias("ord"),
                        F.lit(0).alias("is_point"), *ids)
    events = pts.unionByName(qs).withColumn("chunk", chunk)
    marks = {s_: F.when((F.col("is_point") == 1) & (F.col("series") == s_), 1).otherwise(0)
             for s_ in series}
    events = events.withColumns({f"p{s_}": m for s_, m in marks.items()})
    w = (Window.partitionBy(key, "chunk").orderBy("t", "ord")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = events.withColumns({f"l{s_}": F.sum(f"p{s_}").over(w) for s_ in series}) \
        .where(F.col("is_point") == 0)
    per_chunk = events.groupBy(key, "chunk").agg(*[F.sum(f"p{s_}").alias(f"n{s_}")
                                                   for s_ in series])
    earlier = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(key, "chunk", *[
        F.coalesce(F.sum(f"n{s_}").over(earlier), F.lit(0)).alias(f"o{s_}") for s_ in series])
    picked_local = F.coalesce(*[F.when(F.col("series") == s_, F.col(f"l{s_}")) for s_ in series])
    picked_offset = F.coalesce(*[F.when(F.col("series") == s_, F.col(f"o{s_}")) for s_ in series])
    return (local.join(offsets, [key, "chunk"])
            .select(*ids, "series", (picked_local + picked_offset).cast("bigint").alias("count")))
