"""Runnable jobs that write: loading, quarantine, clean-up, layouts, the
employee table and roster, encryption and the streaming totals.

Each takes ``(spark, path, ...)`` where ``path`` holds the raw extracts, and
an optional output location; without one, output goes to a fresh folder
under the session's work folder (see ``flightops.session.work_dir``).  Every
job returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from flightops.functions.crypto import read_key
from flightops.functions.timecalc import TimeLike
from flightops.operators import employees, encryption, integrity
from flightops.schema import SCHEMAS
from flightops.plans.jobs import SNAPSHOT_AS_OF
from flightops.session import checkpoint_dir, work_dir
from flightops.sources import archive, erasure, layout, publish
from flightops.sources.tables import read_table, read_tables, stream_table, table_path
from flightops.sources.versions import TableStore
from flightops.streaming import roster as roster_stream
from flightops.streaming import totals

# Default time range of the window reports: one week.
WINDOW_START = "2024-03-01 00:00:00"
WINDOW_END = "2024-03-08 00:00:00"
TICKET_BUCKETS = 8
# Flights that arrived before this moment are archived, and their passengers erased.
ARCHIVE_BEFORE = "2024-01-01 00:00:00"


def integrity_violations(spark: SparkSession, path: str, as_of: TimeLike = SNAPSHOT_AS_OF) -> DataFrame:
    return integrity.integrity_violations(publish.read_extracts(spark, path, as_of))


def load_airline_tables(spark: SparkSession, path: str, database: str = "airline",
                        location: str | None = None, as_of: TimeLike = SNAPSHOT_AS_OF) -> DataFrame:
    checkpoint_dir(spark)
    return publish.load_airline_tables(spark, path, database,
                                       location or work_dir(spark, "airline-db"), as_of)


def load_vendors_licenses_tasks(spark: SparkSession, path: str, database: str = "airline_details",
                                location: str | None = None) -> DataFrame:
    checkpoint_dir(spark)
    return publish.load_details(spark, path, database, location or work_dir(spark, "details-db"))


def quarantine_invalid_rows(spark: SparkSession, path: str, out: str | None = None,
                            as_of: TimeLike = SNAPSHOT_AS_OF) -> DataFrame:
    """Write the kept and the quarantined rows of every table; return counts."""
    out = out or work_dir(spark, "quarantine")
    annotated = {name: df.checkpoint() for name, df in
                 integrity.quarantine_split(publish.read_extracts(spark, path, as_of)).items()}
    for name, df in annotated.items():
        bad = F.size("violations") > 0
        df.where(~bad).drop("violations").write.mode("overwrite").parquet(f"{out}/kept/{name}")
        (df.where(bad)
         .withColumn("rules", F.array_distinct(F.transform("violations", lambda v: v["rule"])))
         .drop("violations")
         .write.mode("overwrite").parquet(f"{out}/quarantined/{name}"))
    return integrity.quarantine_counts(annotated)


def deduplicate_tickets(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write clean tickets and conflicting versions; return the clean ones."""
    out = out or work_dir(spark, "tickets-dedup")
    checkpoint_dir(spark)
    clean, conflicts = integrity.deduplicate_rows(read_table(spark, path, "tickets"),
                                                  "ticket_number", materialise=True)
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    conflicts.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(SCHEMAS["tickets"]).parquet(f"{out}/clean")


def merge_into_employee_table(spark: SparkSession, changes: DataFrame, table: str) -> DataFrame:
    """Upsert change rows into the versioned employee table at ``table``.

    Each merge writes the whole current table to a new folder and publishes it in
    one step; a merge that stops before leaves the table as it was.
    """
    store = TableStore(spark, table)
    version = store.latest()
    current = current_employee_table(spark, table, version) if version else None
    rows = store.stage("employees", employees.merge_employee_changes(changes, current))
    return current_employee_table(spark, table, store.commit({"employees": [rows]}, version))


def current_employee_table(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The employee table at ``table``, by default in its newest version."""
    return TableStore(spark, table).read("employees", employees.EMPLOYEE_TABLE, version)


def merge_employee_changes(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    checkpoint_dir(spark)
    table = table or work_dir(spark, "employees")
    return merge_into_employee_table(spark, read_table(spark, path, "employee_changes"), table)


def stream_employee_table(spark: SparkSession, path: str, table: str | None = None,
                          checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge all change files that have arrived into the employee table, batch by
    batch; return the table.

    A merge keeps each employee's largest ``change_seq``, so a batch that comes
    again, late or in another order changes nothing.
    """
    checkpoint_dir(spark)
    table = table or work_dir(spark, "employees-stream")
    changes = stream_table(spark, "employee_changes", table_path(path, "employee_changes"),
                           max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_employee_table(batch.sparkSession, batch, table)

    (changes.writeStream.foreachBatch(merge).trigger(availableNow=True)
     .option("checkpointLocation", checkpoint or f"{table}-checkpoint").start().awaitTermination())
    return current_employee_table(spark, table)


def archive_old_flights(spark: SparkSession, path: str, cutoff: TimeLike = ARCHIVE_BEFORE,
                        store: str | None = None) -> DataFrame:
    """Move flights that arrived before ``cutoff``, with their tickets and crew duties, to
    an archive by month; return its rows per table and month.

    ``store`` is a table store.  A new one starts with the extracts under ``path`` as its
    live tables; those files are only read.
    """
    tables = TableStore(spark, store or work_dir(spark, "flight-archive"))
    if not tables.latest():
        tables.commit({name: [table_path(path, name)] for name in archive.TABLES}, 0)
    return archive.archived_rows(tables, archive.archive_flights(tables, cutoff))


def erase_expired_personal_data(spark: SparkSession, path: str, cutoff: TimeLike = ARCHIVE_BEFORE,
                                store: str | None = None) -> DataFrame:
    """Erase passengers of flights before ``cutoff`` and account holders without later
    tickets; return the erased records.  A new ``store`` starts with the extracts under
    ``path``, which are only read."""
    tables = TableStore(spark, store or work_dir(spark, "erased"))
    if not tables.latest():
        tables.commit({name: [table_path(path, name)] for name in erasure.TABLES}, 0)
    return erasure.erase_expired(tables, cutoff)


def backfill_maintenance_workers(spark: SparkSession, path: str,
                                 roster_path: str | None = None) -> DataFrame:
    """Append missing current maintenance employees to the roster table."""
    checkpoint_dir(spark)
    roster_path = roster_path or work_dir(spark, "roster")
    t = read_tables(spark, path)
    roster_stream.start_roster(t["mechanics"], roster_path)
    current = employees.current_employees(t["employee_changes"])
    new = employees.missing_maintenance_workers(
        current, roster_stream.read_roster(spark, roster_path)).checkpoint()
    if not new.isEmpty():
        new.write.mode("append").parquet(roster_path)
    return roster_stream.read_roster(spark, roster_path)


def sync_maintenance_workers(spark: SparkSession, path: str, roster_path: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Run the roster stream over all available change files; return the roster."""
    checkpoint_dir(spark)
    roster_path = roster_path or work_dir(spark, "roster-stream")
    checkpoint = checkpoint or f"{roster_path}-checkpoint"
    roster_stream.start_roster(read_table(spark, path, "mechanics"), roster_path)
    query = roster_stream.sync_maintenance_workers(
        spark, table_path(path, "employee_changes"), roster_path, checkpoint)
    query.awaitTermination()
    return roster_stream.read_roster(spark, roster_path)


def stream_flight_revenue(spark: SparkSession, path: str, sink: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    sink = sink or work_dir(spark, "flight-revenue-stream")
    query = totals.stream_flight_revenue(spark, table_path(path, "tickets"), sink,
                                         checkpoint or f"{sink}-checkpoint")
    query.awaitTermination()
    return totals.read_totals(spark, sink, "flight_number")


def stream_completed_revenue(spark: SparkSession, path: str, as_of: TimeLike = SNAPSHOT_AS_OF,
                             sink: str | None = None, checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streams of flights and tickets over all files that have arrived; return
    the totals of every flight completed by ``as_of``."""
    sink = sink or work_dir(spark, "completed-revenue-stream")
    query = totals.stream_completed_revenue(
        spark, table_path(path, "flights"), table_path(path, "tickets"), sink, checkpoint or f"{sink}-checkpoint",
        max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return totals.read_completed_revenue(spark, sink, as_of)


def stream_service_backlog(spark: SparkSession, path: str, sink: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    sink = sink or work_dir(spark, "service-backlog-stream")
    query = totals.stream_service_backlog(spark, table_path(path, "service_requests"), sink,
                                          checkpoint or f"{sink}-checkpoint")
    query.awaitTermination()
    return totals.read_totals(spark, sink, "plane")


def cluster_flights_by_time(spark: SparkSession, path: str, out: str | None = None,
                            time_column: str = "arrival_ts") -> DataFrame:
    out = out or work_dir(spark, "flights-by-time")
    layout.cluster_flights_by_time(read_table(spark, path, "flights"), out, time_column)
    return layout.read_clustered_flights(spark, out).select(
        *layout.FLIGHT_COLUMNS, layout.month_column(time_column))


def flights_in_time_window(spark: SparkSession, path: str, t1: TimeLike = WINDOW_START,
                           t2: TimeLike = WINDOW_END, layout_path: str | None = None) -> DataFrame:
    """Flights arriving in [t1, t2), read through the time-clustered layout;
    the layout is written first when no ``layout_path`` is given."""
    if layout_path is None:
        layout_path = work_dir(spark, "flights-by-time")
        layout.cluster_flights_by_time(read_table(spark, path, "flights"), layout_path)
    return layout.flights_in_time_window(spark, layout_path, t1, t2)


def flights_in_the_air(spark: SparkSession, path: str, t1: TimeLike = WINDOW_START,
                       t2: TimeLike = WINDOW_END, layout_path: str | None = None) -> DataFrame:
    """Flights under way at any time in [t1, t2), read through the layout by both
    times; the layout is written first when no ``layout_path`` is given."""
    if layout_path is None:
        layout_path = work_dir(spark, "flights-by-both-times")
        layout.cluster_flights_by_both_times(read_table(spark, path, "flights"), layout_path)
    return layout.flights_in_the_air(spark, layout_path, t1, t2)


def bucket_tickets_by_flight(spark: SparkSession, path: str, buckets: int = TICKET_BUCKETS,
                             table: str | None = None) -> DataFrame:
    location = work_dir(spark, "tickets-by-flight")
    name = table or "tickets_by_flight_" + location.rsplit("-", 1)[-1]
    layout.bucket_tickets_by_flight(read_table(spark, path, "tickets"), name, buckets, location)
    return spark.table(name)


def export_flight_manifests(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "manifests")
    t = read_tables(spark, path)
    layout.export_flight_manifests(t["tickets"], t["flights"], out)
    return layout.read_flight_manifests(spark, out)


def migrate_ticket_birth_dates(spark: SparkSession, path: str, key_path: str,
                               out: str | None = None, search_key_path: str | None = None) -> DataFrame:
    """Write tickets with encrypted birth dates to a new location; the source
    is left untouched.  With a second key, the dates can be searched for."""
    out = out or work_dir(spark, "tickets-encrypted")
    migrated = encryption.encrypt_birth_dates(
        read_table(spark, path, "tickets"), read_key(spark, key_path),
        read_key(spark, search_key_path) if search_key_path else None)
    migrated.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def decrypt_birth_dates(spark: SparkSession, migrated_path: str, key_path: str) -> DataFrame:
    return encryption.decrypt_birth_dates(spark.read.parquet(migrated_path),
                                          read_key(spark, key_path))


def find_passengers_by_birth_date(spark: SparkSession, migrated_path: str, key_path: str, search_key_path: str,
                                  dates: Iterable[dt.date]) -> DataFrame:
    """Passengers born on one of ``dates``, from tickets migrated with a search key."""
    sought = spark.createDataFrame([(d,) for d in dates], "birth_date date")
    return encryption.find_by_birth_date(spark.read.parquet(migrated_path), sought, read_key(spark, key_path),
                                         read_key(spark, search_key_path))


def rotate_birth_date_key(spark: SparkSession, migrated_path: str, old_key_path: str,
                          new_key_path: str, out: str | None = None) -> DataFrame:
    """Write the tickets re-encrypted under the new key to a new location."""
    out = out or work_dir(spark, "tickets-rekeyed")
    rotated = encryption.rotate_birth_date_key(spark.read.parquet(migrated_path),
                                               read_key(spark, old_key_path),
                                               read_key(spark, new_key_path))
    rotated.write.mode("error").parquet(out)
    return spark.read.parquet(out)
