"""Running per-key totals over streamed rows, kept in a sink table.

The jobs aggregate a stream with state in the streaming checkpoint.  Each
micro-batch writes only the totals that it changed, to a folder of its own, and
``read_totals`` takes every key's latest ones; so a batch costs what it changes,
readers always find whole totals, and a batch that runs again replaces its own
folder.  A restart resumes from the checkpoint, so no row is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from flightops.functions.keys import code_key
from flightops.functions.timecalc import TimeLike, ts_lit
from flightops.schema import MONEY_SUM
from flightops.sources.tables import stream_table


def _sink_writer(sink_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_path}/batch={batch_id}")
    return write


def read_totals(spark: SparkSession, sink_path: str, key: str) -> DataFrame:
    """The latest totals of every ``key`` in the sink."""
    stored = spark.read.parquet(sink_path)
    totals = [c for c in stored.columns if c not in (key, "batch")]
    latest = stored.groupBy(key).agg(F.max_by(F.struct(*totals), "batch").alias("latest"))
    return latest.select(key, "latest.*")


def flight_revenue_stream(tickets: DataFrame) -> DataFrame:
    """Tickets sold and revenue per flight over a stream of ticket rows; an
    identical row arriving again counts once."""
    return (tickets.dropDuplicates()
            .groupBy("flight_number")
            .agg(F.count(F.lit(1)).alias("tickets_sold"),
                 F.sum("price").cast(MONEY_SUM).alias("revenue")))


def service_backlog_stream(requests: DataFrame) -> DataFrame:
    """Open requests and highest priority per aircraft over a stream of
    service requests."""
    return (requests.where(F.col("resolution_date").isNull())
            .groupBy(code_key("plane").alias("plane"))
            .agg(F.count(F.lit(1)).alias("open_requests"),
                 F.max("priority").alias("max_priority")))


def completed_revenue_stream(flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Arrival, tickets sold and revenue per flight number over streams of both tables.

    Both streams feed one aggregate instead of a join, so neither has to wait for the
    other, no row comes too late, and a flight's state is a single row.
    """
    sold = tickets.dropDuplicates().select(
        "flight_number", F.lit(None).cast("timestamp_ntz").alias("arrival_ts"), "price", F.lit(1).alias("ticket"))
    arrivals = flights.select("flight_number", "arrival_ts", F.lit(None).cast(tickets.schema["price"].dataType)
                              .alias("price"), F.lit(0).alias("ticket"))
    return (arrivals.unionByName(sold).groupBy("flight_number")
            .agg(F.max("arrival_ts").alias("arrival_ts"), F.sum("ticket").alias("tickets_sold"),
                 F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY_SUM).alias("revenue")))


def read_completed_revenue(spark: SparkSession, sink_path: str, as_of: TimeLike) -> DataFrame:
    """Totals of the flights in the sink that arrived before ``as_of``."""
    return read_totals(spark, sink_path, "flight_number").where(F.col("arrival_ts") < ts_lit(as_of))


def _start(totals: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = (totals.writeStream.outputMode("update").foreachBatch(_sink_writer(sink_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_flight_revenue(spark: SparkSession, folder: str, sink_path: str, checkpoint_path: str,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    return _start(flight_revenue_stream(stream_table(spark, "tickets", folder, max_files_per_trigger)),
                  sink_path, checkpoint_path, available_now)


def stream_service_backlog(spark: SparkSession, folder: str, sink_path: str, checkpoint_path: str,
                           available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    return _start(service_backlog_stream(stream_table(spark, "service_requests", folder, max_files_per_trigger)),
                  sink_path, checkpoint_path, available_now)


def stream_completed_revenue(spark: SparkSession, flights: str, tickets: str, sink_path: str,
                             checkpoint_path: str, available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from the folders ``flights`` and ``tickets``."""
    streams = [stream_table(spark, name, folder, max_files_per_trigger)
               for name, folder in (("flights", flights), ("tickets", tickets))]
    return _start(completed_revenue_stream(*streams), sink_path, checkpoint_path, available_now)


# DuckDB SQL of the final totals after the whole table has streamed.
STREAM_FLIGHT_REVENUE_SQL = """
SELECT flight_number, count(*) AS tickets_sold, CAST(sum(price) AS DECIMAL(29, 4)) AS revenue
FROM (SELECT DISTINCT * FROM tickets) GROUP BY flight_number
"""

STREAM_SERVICE_BACKLOG_SQL = """
SELECT upper(rtrim(plane)) AS plane, count(*) AS open_requests, max(priority) AS max_priority
FROM service_requests WHERE resolution_date IS NULL GROUP BY 1
"""

STREAM_COMPLETED_REVENUE_SQL = """
SELECT f.flight_number, f.arrival_ts, count(t.flight_number) AS tickets_sold,
       CAST(coalesce(sum(t.price), 0) AS DECIMAL(29, 4)) AS revenue
FROM flights f LEFT JOIN (SELECT DISTINCT * FROM tickets) t USING (flight_number)
WHERE f.arrival_ts < TIMESTAMP '2025-06-01 00:00:00' GROUP BY 1, 2
"""
