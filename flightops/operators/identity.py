"""Dense identity keys for a batch of new rows, in a given order.

The rows are range-partitioned and sorted on the order columns, and the
partition of every row is frozen with a checkpoint.  Per-partition row counts
(one row per partition) give each partition's offset; a row's key is the
offset plus its position inside its sorted partition.  No step puts more than
one partition's rows in a task, and the keys do not depend on how the input
was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from flightops.session import checkpoint_dir


def _asc(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first()


def largest_key(existing: DataFrame, key: str) -> int:
    """The largest key already stored (0 for an empty table): one aggregate row."""
    top = existing.agg(F.max(key)).first()[0]
    return int(top) if top is not None else 0


def assign_identity(batch: DataFrame, order_by: Sequence[str | Column], after: int | None = None,
                    key: str = "new_key", partitions: int | None = None,
                    existing: DataFrame | None = None,
                    existing_key: str | None = None) -> DataFrame:
    """Number ``batch`` rows ``after + 1, after + 2, ...`` in ``order_by`` order
    (ascending, NULLs first, text by code point), with no gaps.  Without
    ``after``, numbering continues after the largest ``existing_key`` of
    ``existing`` (or starts at 1)."""
    if after is None:
        after = largest_key(existing, existing_key or key) if existing is not None else 0
    spark = batch.sparkSession
    checkpoint_dir(spark)
    order = [_asc(c) for c in order_by]
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    frozen = (batch.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("id__part", F.spark_partition_id())
              .withColumn("id__mono", F.monotonically_increasing_id())
              .checkpoint())
    # monotonically_increasing_id puts the partition index in the upper bits
    # and the row's position in the lower 33 bits.
    local = F.col("id__mono") - F.shiftleft(F.col("id__part").cast("long"), 33)
    counts = frozen.groupBy("id__part").agg(F.count(F.lit(1)).alias("id__n"))
    before = Window.orderBy("id__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("id__part",
                            F.coalesce(F.sum("id__n").over(before), F.lit(0)).alias("id__off"))
    return (frozen.join(F.broadcast(offsets), "id__part")
            .withColumn(key, (F.lit(after) + F.col("id__off") + local + 1).cast("bigint"))
            .drop("id__part", "id__mono", "id__off"))
