"""Physical layouts that let scans skip data, and folder-per-day exports.

* Flights clustered by time: files partitioned by month of the time column
  and range-partitioned and sorted on it, so a time-range filter prunes
  partitions and Parquet row groups.
* Flights clustered by departure and arrival together: files follow a
  space-filling curve, so a range on either time, or on both, skips files.
* Tickets bucketed by flight: a per-flight lookup reads one bucket, and
  joins or aggregates on the flight need no exchange of the table.
* Flight manifests written one folder per departure day; a rerun replaces
  the whole export, so a day whose flights have all moved leaves no folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flightops.functions.timecalc import TimeLike, month_start, ts_lit, wall_clock_units
from flightops.schema import SCHEMAS

FLIGHT_COLUMNS = [f.name for f in SCHEMAS["flights"].fields]
TICKET_COLUMNS = [f.name for f in SCHEMAS["tickets"].fields]


def month_column(time_column: str) -> str:
    return f"{time_column.removesuffix('_ts')}_month"


def cluster_flights_by_time(flights: DataFrame, path: str, time_column: str = "arrival_ts",
                            files: int | None = None) -> None:
    """Write flights partitioned by month of ``time_column``, with rows range
    partitioned and sorted on it, so each file covers a narrow time range."""
    spark = flights.sparkSession
    n = files or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    part = month_column(time_column)
    (flights.withColumn(part, month_start(time_column))
     .repartitionByRange(n, time_column)
     .sortWithinPartitions(time_column)
     .write.mode("overwrite").partitionBy(part).parquet(path))


def read_clustered_flights(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def flights_in_time_window(spark: SparkSession, path: str, t1: TimeLike, t2: TimeLike,
                           time_column: str = "arrival_ts") -> DataFrame:
    """Flights with t1 <= time < t2 read from the clustered layout at ``path``.

    The month predicate prunes partitions; the time predicate is pushed to
    the Parquet reader, which skips row groups outside the range.
    """
    part = month_column(time_column)
    lo, hi = ts_lit(t1), ts_lit(t2)
    return (read_clustered_flights(spark, path)
            .where((F.col(part) >= month_start(lo)) & (F.col(part) <= month_start(hi)))
            .where((F.col(time_column) >= lo) & (F.col(time_column) < hi))
            .select(*FLIGHT_COLUMNS))


def _spread_bits(n: Column) -> Column:
    """A number below 2^31 with a zero bit put before each of its bits."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        n = n.bitwiseOR(F.shiftleft(n, shift)).bitwiseAND(F.lit(mask))
    return n


def curve_place(departure: str, arrival: str) -> Column:
    """Place of a flight on the Z-order curve through both times, in minutes.
    A missing time counts as the earliest."""
    minutes = [F.coalesce(wall_clock_units(c, 60).cast("long") + (1 << 30), F.lit(0).cast("long"))
               for c in (departure, arrival)]
    return F.shiftleft(_spread_bits(minutes[0]), 1).bitwiseOR(_spread_bits(minutes[1]))


def cluster_flights_by_both_times(flights: DataFrame, path: str, files: int | None = None) -> None:
    """Write flights in files that each cover a narrow range of departures and
    of arrivals.  Files are of even size, however busy a season is."""
    n = files or max(1, int(flights.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    (flights.select(*FLIGHT_COLUMNS, curve_place("departure_ts", "arrival_ts").alias("place"))
     .repartitionByRange(n, "place", "flight_number").sortWithinPartitions("place", "flight_number")
     .drop("place").write.mode("overwrite").parquet(path))


def flights_in_the_air(spark: SparkSession, path: str, t1: TimeLike, t2: TimeLike) -> DataFrame:
    """Flights under way at any time in [t1, t2), from the layout at ``path``.
    Flights without a departure or arrival time are left out."""
    return read_clustered_flights(spark, path).where(
        (F.col("departure_ts") < ts_lit(t2)) & (F.col("arrival_ts") > ts_lit(t1)))


def bucket_tickets_by_flight(tickets: DataFrame, table: str, buckets: int,
                             path: str | None = None) -> None:
    """Write tickets as a table bucketed and sorted by flight number.

    Rows are dealt by the same hash as the buckets, so each bucket is one file.
    """
    writer = (tickets.select(*TICKET_COLUMNS).repartition(buckets, "flight_number")
              .write.mode("overwrite")
              .bucketBy(buckets, "flight_number").sortBy("flight_number"))
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def export_flight_manifests(tickets: DataFrame, flights: DataFrame, path: str) -> None:
    """Write each flight's passengers into one folder per departure day, in
    place of an earlier export at ``path``."""
    legs = flights.select("flight_number", "departure_ts",
                          F.to_date("departure_ts").alias("departure_day"))
    manifest = (tickets.select("flight_number", "ticket_number", "first_name", "last_name")
                .distinct().join(legs, "flight_number"))
    (manifest.select("departure_day", "flight_number", "departure_ts", "ticket_number",
                     "first_name", "last_name")
     .repartitionByRange("departure_day", "flight_number")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("departure_day").parquet(path))


def read_flight_manifests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("departure_day", "flight_number", "departure_ts",
                                           "ticket_number", "first_name", "last_name")


# DuckDB SQL of what the layouts hold when read back.
CLUSTER_FLIGHTS_BY_TIME_SQL = """
SELECT *, CAST(date_trunc('month', arrival_ts) AS DATE) AS arrival_month FROM flights
"""

FLIGHTS_IN_TIME_WINDOW_SQL = """
SELECT * FROM flights
WHERE arrival_ts >= TIMESTAMP '2024-03-01 00:00:00' AND arrival_ts < TIMESTAMP '2024-03-08 00:00:00'
"""

FLIGHTS_IN_THE_AIR_SQL = """
SELECT * FROM flights
WHERE departure_ts < TIMESTAMP '2024-03-08 00:00:00' AND arrival_ts > TIMESTAMP '2024-03-01 00:00:00'
"""

BUCKET_TICKETS_BY_FLIGHT_SQL = """
SELECT * FROM tickets
"""

EXPORT_FLIGHT_MANIFESTS_SQL = """
SELECT CAST(f.departure_ts AS DATE) AS departure_day, t.flight_number, f.departure_ts,
       t.ticket_number, t.first_name, t.last_name
FROM (SELECT DISTINCT flight_number, ticket_number, first_name, last_name FROM tickets) t
JOIN flights f ON f.flight_number = t.flight_number
"""
