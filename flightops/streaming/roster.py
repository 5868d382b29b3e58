"""Keeping the maintenance roster current from the employee change stream.

Every inserted or updated employee record whose job code is M enrols that
employee at level 1 unless already enrolled.  Nobody is removed and levels
never change, so an employee who moves to M and back within one micro-batch
is still enrolled: each change row counts, not only the latest.

The roster table is the job's only state.  Each micro-batch anti-joins its
candidates against the stored roster before appending, so a batch replayed
after a failure adds nothing; the stream's checkpoint records progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from flightops.operators.employees import is_maintenance
from flightops.schema import SCHEMAS
from flightops.session import path_exists
from flightops.sources.tables import stream_table

ROSTER_SCHEMA = SCHEMAS["mechanics"]


def read_roster(spark: SparkSession, roster_path: str) -> DataFrame:
    return spark.read.schema(ROSTER_SCHEMA).parquet(roster_path)


def enrol_changes(spark: SparkSession, changes: DataFrame, roster_path: str) -> int:
    """Append level-1 roster rows for maintenance changes not yet enrolled.

    The batch step of the stream, also callable on any batch of change rows.
    Returns the number of employees added.
    """
    candidates = (changes.where(is_maintenance()).select("employee_id").distinct()
                  .join(read_roster(spark, roster_path).select("employee_id"), "employee_id",
                        "left_anti")
                  .select("employee_id", F.lit(1).cast("smallint").alias("maintenance_level"))
                  .checkpoint())
    added = candidates.count()
    if added:
        candidates.write.mode("append").parquet(roster_path)
    return added


def start_roster(roster: DataFrame, roster_path: str) -> None:
    """Write the starting roster unless the roster table already exists."""
    if not path_exists(roster.sparkSession, roster_path):
        roster.select("employee_id", "maintenance_level").write.mode("error").parquet(roster_path)


def sync_maintenance_workers(spark: SparkSession, folder: str, roster_path: str,
                             checkpoint_path: str,
                             available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from the employee change files arriving in ``folder``
    into the roster table at ``roster_path``."""
    stream = stream_table(spark, "employee_changes", folder, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        enrol_changes(spark, batch, roster_path)

    writer = (stream.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
